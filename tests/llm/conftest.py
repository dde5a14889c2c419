import pyarrow as pa
import pytest

from tillscope.llm import bpe
from tillscope.llm.queries import word_tokenizer_path

# Column names the operators use internally, plus one that looks like a nested field.
CONFLICTING_COLUMNS = [
    "row",
    "key",
    "block",
    "shard",
    "words",
    "size",
    "score",
    "failures",
    "n_words",
    "part",
    "a.b",
]


@pytest.fixture(autouse=True)
def few_partitions(setting):
    setting("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def table(spark):
    """Return a factory for two-partition DataFrames, with extra columns added to expose name collisions."""

    def create_df(rows, **schema):
        columns = {
            name: pa.array([row[i] for row in rows], dtype)
            for i, (name, dtype) in enumerate(schema.items())
        }
        extra_columns = dict.fromkeys(
            CONFLICTING_COLUMNS, pa.array(["extra"] * len(rows), pa.string())
        )
        return spark.createDataFrame(pa.table(columns | extra_columns)).coalesce(2)

    return create_df


@pytest.fixture
def docs(table):
    return lambda rows: table(rows, doc_id=pa.int64(), text=pa.string())


@pytest.fixture
def one_way_tasks(spark, setting, monkeypatch):
    """Use tiny Arrow batches and fail any ``mapInArrow`` task that yields output before consuming all its input."""
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def checked_map_in_arrow(df, func, schema):
        def checked_func(batches):
            batches = iter(batches)
            for result in func(batches):
                if next(batches, None) is not None:
                    raise RuntimeError("A result was sent before all input was read.")
                yield result

        return original_map_in_arrow(df, checked_func, schema)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", checked_map_in_arrow)


@pytest.fixture(scope="session")
def tokenizer():
    return bpe.load_tokenizer(word_tokenizer_path())
