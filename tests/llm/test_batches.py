import pyarrow as pa
import pytest

from tests.support import assert_rows
from tillscope.llm.batches import spool_batches


@pytest.mark.parametrize("limit", [0, 100, 1 << 20])
def test_spool_consumes_all_input_then_yields_batches_in_order(limit):
    batches = [
        pa.record_batch({"words": [["a"], None, [], [str(size)] * size]}).slice(
            size % 5
        )
        for size in range(9)
    ]
    source = iter(batches)
    results = spool_batches(source, limit)
    first_batch = next(results)
    assert next(source, None) is None
    assert [first_batch, *results] == batches


def test_empty_spark_arrays_round_trip_through_spool_file(table):
    df = table(
        [([],), (None,)], parts=pa.list_(pa.struct({"values": pa.binary()}))
    ).select("parts")
    assert_rows(
        df.mapInArrow(lambda batches: spool_batches(batches, 0), df.schema),
        [([],), (None,)],
    )
