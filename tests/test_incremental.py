"""Merging a later load into a stored profile equals recomputing over all rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimcohort.operators.incremental import FEED_NAMES
from claimcohort.plans.incremental import merge_profile
from claimcohort.plans.queries import _inputs
from claimcohort.plans.study import build_study
from claimcohort.sources.feeds import Feeds
from compare import as_bag, rows_of_spark


def _split(feeds: Feeds, share: int, seed: int) -> tuple[Feeds, Feeds]:
    """Split every feed's rows by a hash of the whole row into two loads."""
    def bucket(df):
        return F.abs(F.xxhash64(F.lit(seed), *df.columns)) % 100 < share

    earlier = Feeds(**{n: feeds.table(n).where(bucket(feeds.table(n))) for n in FEED_NAMES})
    later = Feeds(**{n: feeds.table(n).where(~bucket(feeds.table(n))) for n in FEED_NAMES})
    return earlier, later


@pytest.mark.parametrize("share,seed", [(70, 1), (20, 2), (95, 3)])
def test_merge_equals_full_recompute(spark, sf0001, share, seed):
    feeds, codes = _inputs(spark, sf0001)
    earlier, later = _split(feeds, share, seed)
    stored = build_study(earlier, codes).patient_profile
    merged = merge_profile(stored, earlier, later, codes)
    full = build_study(feeds, codes).patient_profile
    assert as_bag(rows_of_spark(merged)) == as_bag(rows_of_spark(full))
