from pathlib import Path

import pyarrow.parquet as pq
import pytest

from playtally.llm.frames import add_row_number
from tests.llm.corpora import make_dataframe, normalize_rows

COALESCE_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.enabled"


@pytest.fixture
def many_tasks(spark):
    """Yield a session with AQE partition coalescing disabled, so small shuffles keep multiple partitions."""
    original_value = spark.conf.get(COALESCE_PARTITIONS_KEY)
    spark.conf.set(COALESCE_PARTITIONS_KEY, "false")
    yield spark
    spark.conf.set(COALESCE_PARTITIONS_KEY, original_value)


def test_add_row_number_numbers_large_tie_group_consecutively_across_partitions(
    many_tasks,
):
    groups = {
        "hot": [1, *[5] * 400, 9],
        "even": list(range(60)),
        None: [2, 2, 3],
        "single": [0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    df = make_dataframe(
        many_tasks, rows, "name string, value long", partitions=8
    ).select("name", "value")
    expected = (
        (key, value, row_number)
        for key, values in groups.items()
        for row_number, value in enumerate(values)
    )
    assert normalize_rows(
        add_row_number(df, within="name", order="value").collect()
    ) == normalize_rows(expected)

    sorted_runs_dir = max(
        Path(many_tasks.conf.get("spark.checkpoint.dir")).glob("sorted-runs-*")
    )
    assert (
        max(
            pq.read_metadata(part_file).num_rows
            for part_file in sorted_runs_dir.glob("*.parquet")
        )
        < 200
    )
