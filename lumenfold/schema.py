"""Column names and fixed quantities of the night-light panel."""

PLACE_COL = "place_id"
YEAR_COL = "obs_year"
PRICE_COL = "land_price"

LIGHT_COLS = ("mean_light", "sum_light")
MEASURE_COLS = (*LIGHT_COLS, "area")

# A pooled row is identified by its data set and its position there; a reading by place and year.
ROW_KEY = ("is_train", "row_id")
READING_KEY = (PLACE_COL, YEAR_COL)

# Ascending sort expressions: training rows first, then by position in the file.
FILE_ORDER = ("NOT is_train", "row_id")

# The header under which each column is exchanged in CSV files, and its type.
CSV_COLUMNS = {
    "place_id": ("PlaceID", "bigint"),
    "obs_year": ("Year", "int"),
    "mean_light": ("MeanLight", "double"),
    "sum_light": ("SumLight", "double"),
    "land_price": ("AverageLandPrice", "double"),
}

TRAIN_FOLDER = "train.csv"
EVALUATION_FOLDER = "evaluation.csv"

# The brightest value that the sensor reports.
SENSOR_SATURATION_VALUE = 63

N_FOLDS = 5
# Rows in this fold train every fold's model and are never validated.
TRAIN_ONLY_FOLD = -1
