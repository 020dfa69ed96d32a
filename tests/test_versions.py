"""Tests that a key's previous and next versions are the same with or without partitioning into version blocks."""

import random

import pytest
from pyspark.errors import PySparkException

from farelake.operators import versions
from farelake.operators.versions import PREVIOUS, VERSIONS_PER_BLOCK
from farelake.schemas import LONG, STRING, VERSION, build_schema
from tests.comparison import to_records
from tests.samples import make_df

HISTORY_SCHEMA = build_schema(key=STRING, commit_version=LONG, total=LONG)


@pytest.fixture(params=[1, VERSIONS_PER_BLOCK // 4], ids=["one block", "many blocks"])
def stride(request) -> int:
    return request.param


def test_adds_previous_values_and_next_version_per_key(spark, stride):
    rng = random.Random(5)
    rows, expected = [], {}
    for key, num_versions in {"hot": 150, None: 12, "once": 1}.items():
        commit_versions = sorted(
            rng.sample(range(0, 200 * stride, stride), num_versions)
        )
        totals = [rng.choice([None, 1, 2]) for _ in commit_versions]
        previous_values = [None, *({"total": total} for total in totals)]
        rows += [
            (key, version, total) for version, total in zip(commit_versions, totals)
        ]
        expected |= {
            (key, version): pair
            for version, pair in zip(
                commit_versions, zip(previous_values, [*commit_versions[1:], None])
            )
        }
    history_df = make_df(spark, HISTORY_SCHEMA, rows + rows[::3])
    version_block = versions.version_block_for_history(history_df)
    assert (version_block is None) == (stride == 1)

    with_previous_df = versions.add_previous_values(
        history_df, ["key"], ["total"], version_block
    )
    actual = to_records(
        versions.add_next_version(with_previous_df, ["key"], "next", version_block)
    )
    assert {
        (row["key"], row[VERSION]): (row[PREVIOUS], row["next"]) for row in actual
    } == expected
    assert len(actual) == len(rows)


def test_rejects_conflicting_rows_for_same_key_and_version(spark, stride):
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [("a", 0, 1), ("a", 9 * stride, None), ("a", 9 * stride, 2)],
    )
    with pytest.raises(PySparkException, match=versions.CONFLICT_MESSAGE):
        versions.add_previous_values(
            history_df,
            ["key"],
            ["total"],
            versions.version_block_for_history(history_df),
        ).collect()
