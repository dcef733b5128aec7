import pytest

from contactflow.llm.common import batch_lists
from contactflow.llm.repeats import likely_repeats, repeated_marks


@pytest.mark.parametrize(("lists", "starts"), [
    ([[7] * 20, [7] * 15], [*range(8), *range(20, 23)]),  # one phrase in two neighbours
    ([[7] * 20, [], [8] * 15], []),
    ([[7] * 12, [7] * 12], []),  # only windows across both lists
])
def test_windows_are_counted_list_by_list(spark, lists, starts):
    rows = spark.createDataFrame([(x,) for x in lists], "words array<bigint>").coalesce(1)
    bitmap = repeated_marks(rows, 13, 7)
    values, ends = batch_lists(rows.toArrow().column("words"))
    assert likely_repeats(bitmap, values, ends, 13, 7)[0].tolist() == starts
    assert bitmap.any() == bool(starts)
