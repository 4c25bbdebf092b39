"""Tests for price CSV output, model column names, type downcasting and the shared directory."""

from types import SimpleNamespace

import pytest

from lumenfold import runtime
from lumenfold.operators.narrowing import ColumnRange
from lumenfold.plans.prediction_store import column_names
from lumenfold.sources.reports import write_price_files
from tests.helpers import read_csv_parts


def test_price_files_are_sorted_lossless_and_overwritten_on_rerun(spark, tmp_path):
    def make_prices(model):
        return spark.range(500, 0, -1).selectExpr(
            f"'{model}' AS model",
            "id AS row_id",
            "if(id = 1, NULL, id / 7) AS predicted_price",
        )

    write_price_files(make_prices("gone"), str(tmp_path), "row_id")
    write_price_files(make_prices("a").union(make_prices("b")), str(tmp_path), "row_id")
    assert sorted(p.name for p in (tmp_path / "prices").glob("model=*")) == [
        "model=a",
        "model=b",
    ]
    actual = read_csv_parts(tmp_path / "prices" / "model=b")
    assert list(actual.row_id) == list(range(1, 501))
    assert list(actual.AverageLandPrice.fillna(-1)) == [
        -1,
        *(i / 7 for i in range(2, 501)),
    ]


def test_model_column_names_are_unique_ignoring_case():
    names = column_names(
        ["FOREST", "Forest", "forest", "label", "model_forest"], taken=["label"]
    )
    assert names["forest"] == "forest" and names["model_forest"] == "model_forest"
    assert len({"label", *(name.lower() for name in names.values())}) == 6


@pytest.mark.parametrize(
    ("column", "new_type"),
    [
        (("int", 0, 126, False), "tinyint"),
        (("int", 0, 127, False), "smallint"),
        (("int", -128, 0, False), "smallint"),
        (("bigint", 0, 32767, False), "int"),
        (("int", 0, 2**31 - 1, False), "bigint"),
        (("double", -1.0, 1e38, False), "float"),
        (("double", -1e39, 0.0, False), "double"),
        (("double", 0.0, 1.0, True), "double"),
        (("int", None, None, False), "int"),
    ],
)
def test_new_type_strictly_contains_column_range(column, new_type):
    assert ColumnRange("x", *column).new_type == new_type


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_has_no_local_fallback_on_cluster(master):
    context = SimpleNamespace(
        master=master, applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
