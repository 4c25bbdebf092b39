import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lumenfold.llm.queries import TOKENIZER_FILE
from tests.llm.samples import EDGE_CASE_TEXTS

TABLES = ("documents", "pages", "embeddings", "benchmark")
# Names that the operators use for their own columns.
CONFLICTING_COLUMNS = (
    "shard slot size spans score lang_pred n_tokens n_hit host path rule verdict node key row "
    "others doc start length ids kept component_id digest payload c0 n form output cuts draws "
    "code error vector id group weight target taken epochs quality rest"
).split()


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="session")
def encode(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def _add_edge_case_rows(table):
    rows = table.to_pylist()[:60]
    edge_cases = [rows[i] | {name: None} for i, name in enumerate(table.column_names)]
    edge_cases += [dict.fromkeys(table.column_names), rows[7], rows[7]]
    if "lang" in table.column_names:
        edge_cases += [
            rows[0] | {"doc_id": 1000 + i, "text": text}
            for i, text in enumerate(EDGE_CASE_TEXTS)
        ]
    table = pa.Table.from_pylist(rows + edge_cases, table.schema)
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["mine"] * len(table)))
    return table


def _derive_data_dir(output_dir, sample_dir, transform):
    for name in TABLES:
        table = pq.read_table(f"{sample_dir}/{name}.parquet").replace_schema_metadata()
        pq.write_table(transform(table), output_dir / f"{name}.parquet")
    return str(output_dir)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory, sample_dir):
    """Tables with a null in each column, duplicate rows and IDs, and conflicting column names."""
    return _derive_data_dir(
        tmp_path_factory.mktemp("odd_corpus"), sample_dir, _add_edge_case_rows
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory, sample_dir):
    return _derive_data_dir(
        tmp_path_factory.mktemp("empty_corpus"), sample_dir, lambda table: table[:0]
    )
