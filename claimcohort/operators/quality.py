"""Data-quality reports over the raw feeds, run before any study step.

Each report is one pass per table: every column's counts are computed as
aggregates of a single scan and only then reshaped into rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimcohort.functions import (
    NULL_TEXT,
    clean_code,
    is_blank,
    is_null_text,
    parse_iso_date,
    year_month,
)
from claimcohort.operators.cohort import cleaned_match_codes
from claimcohort.operators.layout import (
    HEADER,
    NORMALIZED,
    WIDE,
    header_patient_id,
    normalized_patient_id,
    wide_claim_date,
    wide_patient_id,
)
from claimcohort.sources.schemas import HEADER_DIAGNOSIS_SLOTS, WIDE_DIAGNOSIS_SLOTS


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per named DataFrame with its row count, computed in one job."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def _stack(df: DataFrame, structs: list[Column]) -> DataFrame:
    return df.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Missing and placeholder values of every column of one table."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    for c in df.columns:
        aggs.append(F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__null"))
        if c in text_cols:
            aggs.append(F.count(F.when(is_null_text(c), F.lit(1))).alias(f"{c}__text"))
            aggs.append(F.count(F.when(is_blank(c), F.lit(1))).alias(f"{c}__blank"))
    wide = df.agg(*aggs)
    zero = F.lit(0).cast("bigint")
    rows = [
        F.struct(
            F.lit(name).alias("table_name"),
            F.lit(c.lower()).alias("column_name"),
            F.col("_rows").alias("row_count"),
            F.col(f"{c}__null").alias("null_count"),
            (F.col(f"{c}__text") if c in text_cols else zero).alias("null_text_count"),
            (F.col(f"{c}__blank") if c in text_cols else zero).alias("blank_count"),
        )
        for c in df.columns
    ]
    return _stack(wide, rows)


def feed_null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """``null_profile`` of every feed table, stacked."""
    return reduce(DataFrame.unionByName, [null_profile(n, df) for n, df in tables.items()])


def _date_class(c: str) -> Column:
    v = F.col(c)
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(v == F.lit(NULL_TEXT), F.lit("sentinel"))
        .when(parse_iso_date(v).isNotNull(), F.lit("valid"))
        .otherwise(F.lit("invalid"))
    )


def text_date_validation(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Counts of NULL, 'NULL', valid ISO and invalid values per text date column."""
    parts = []
    for table, df, c in columns:
        cls = _date_class(c)
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("row_count"),
                F.count(F.when(cls == "null", F.lit(1))).alias("null_count"),
                F.count(F.when(cls == "sentinel", F.lit(1))).alias("sentinel_count"),
                F.count(F.when(cls == "valid", F.lit(1))).alias("valid_count"),
                F.count(F.when(cls == "invalid", F.lit(1))).alias("invalid_count"),
            ).select(
                F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                "row_count", "null_count", "sentinel_count", "valid_count", "invalid_count",
            )
        )
    return reduce(DataFrame.unionByName, parts)


def invalid_date_rows(columns: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Quarantine: every value that is neither NULL, 'NULL' nor an ISO date."""
    parts = [
        df.where(_date_class(c) == "invalid").select(
            F.lit(table).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).alias("value")
        )
        for table, df, c in columns
    ]
    return reduce(DataFrame.unionByName, parts)


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Row count, distinct rows and the largest number of copies of one row."""
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.sum("_copies").cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.max("_copies").cast("bigint").alias("max_copies"),
    ).select(
        F.lit(name).alias("table_name"),
        F.coalesce("row_count", F.lit(0).cast("bigint")).alias("row_count"),
        "distinct_rows",
        (F.coalesce("row_count", F.lit(0).cast("bigint")) - F.col("distinct_rows")).alias("repeated_rows"),
        F.coalesce("max_copies", F.lit(1).cast("bigint")).alias("max_copies"),
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, [duplicate_rows(n, df) for n, df in tables.items()])


def orphans(child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """Child rows with a non-NULL key that no parent row carries (compared as text)."""
    keys = parent.select(F.col(parent_key).cast("string").alias("_k")).where(F.col("_k").isNotNull()).distinct()
    return child.where(F.col(key).isNotNull()).join(
        keys, F.col(key).cast("string") == keys["_k"], "left_anti"
    )


def orphan_summary(name: str, child: DataFrame, key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    counts = child.agg(
        F.count(F.lit(1)).alias("child_rows"),
        F.count(F.when(F.col(key).isNull(), F.lit(1))).alias("null_key_rows"),
    )
    orphan = orphans(child, key, parent, parent_key).agg(
        F.struct(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.col(key).cast("string")).alias("keys"),
        )
    ).scalar()
    return counts.select(
        F.lit(name).alias("child_table"),
        "child_rows",
        "null_key_rows",
        orphan.getField("rows").alias("orphan_rows"),
        orphan.getField("keys").alias("orphan_keys"),
    )


def orphan_relations(feeds) -> list[tuple[str, DataFrame, str, DataFrame, str]]:
    return [
        ("claims_detail", feeds.claims_detail, "entityid", feeds.claims_header, "entityid"),
        ("claim_diagnosis", feeds.claim_diagnosis, "claimid", feeds.claim_patient, "claimid"),
        ("service_line", feeds.service_line, "claimid", feeds.claim_patient, "claimid"),
    ]


def orphan_child_rows(feeds) -> DataFrame:
    return reduce(DataFrame.unionByName, [orphan_summary(*r) for r in orphan_relations(feeds)])


def claim_number_versions(claims: DataFrame) -> DataFrame:
    """Wide claim numbers that occur with differing row content."""
    contents = (
        claims.where(F.col("claim_number").isNotNull())
        .groupBy(*claims.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    return (
        contents.groupBy("claim_number")
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.sum("_copies").cast("bigint").alias("row_count"),
            F.count_distinct(wide_patient_id()).alias("patients"),
            F.min("statement_from").alias("first_date"),
            F.max("statement_from").alias("last_date"),
        )
        .where(F.col("versions") >= 2)
    )


def diagnosis_values(feeds) -> DataFrame:
    """Every raw diagnosis slot value of the three feeds with its source."""
    wide = feeds.claim_record.select(F.explode(F.array(*WIDE_DIAGNOSIS_SLOTS)).alias("raw_code")).withColumn(
        "source", F.lit(WIDE)
    )
    header = feeds.claims_header.select(
        F.explode(F.array(*HEADER_DIAGNOSIS_SLOTS)).alias("raw_code")
    ).withColumn("source", F.lit(HEADER))
    normalized = feeds.claim_diagnosis.select(F.col("diagnosiscode").alias("raw_code")).withColumn(
        "source", F.lit(NORMALIZED)
    )
    return wide.unionByName(header).unionByName(normalized).where(F.col("raw_code").isNotNull())


def code_spelling_variants(feeds, codes: DataFrame) -> DataFrame:
    """Raw spellings that equal a listed code only after cleanup."""
    counted = diagnosis_values(feeds).groupBy("source", "raw_code").agg(
        F.count(F.lit(1)).alias("occurrences")
    )
    listed = cleaned_match_codes(codes, with_group=True)
    not_exact = counted.join(listed, counted["raw_code"] == listed["match_code"], "left_anti")
    return not_exact.join(listed, clean_code(not_exact["raw_code"]) == listed["match_code"]).select(
        "source", "raw_code", F.col("match_code").alias("list_code"), "aml_group", "occurrences"
    )


def patient_keys(feeds) -> DataFrame:
    """(source, patient_id) of every raw row of the three keyed feeds."""
    return (
        feeds.claim_record.select(F.lit(WIDE).alias("source"), wide_patient_id().alias("patient_id"))
        .unionByName(feeds.claims_header.select(F.lit(HEADER).alias("source"), header_patient_id().alias("patient_id")))
        .unionByName(
            feeds.claim_patient.select(F.lit(NORMALIZED).alias("source"), normalized_patient_id().alias("patient_id"))
        )
    )


def patient_key_index(feeds) -> DataFrame:
    """Raw rows per derived patient key and feed, NULL key included."""
    return patient_keys(feeds).groupBy("source", "patient_id").agg(F.count(F.lit(1)).alias("row_count"))


def hot_patient_keys(feeds, n: int = 10) -> DataFrame:
    """The ``n`` keys with most raw rows per feed, with their share of the feed."""
    index = patient_key_index(feeds)
    totals = index.groupBy("source").agg(F.sum("row_count").alias("_total"))
    parts = []
    for source in (WIDE, HEADER, NORMALIZED):
        order = [F.desc("row_count"), F.asc("patient_id")]
        top = index.where((F.col("source") == source) & F.col("patient_id").isNotNull()).orderBy(*order).limit(n)
        parts.append(top)
    ranked = reduce(DataFrame.unionByName, parts).withColumn(
        "key_rank",
        F.row_number().over(Window.partitionBy("source").orderBy(F.desc("row_count"), F.asc("patient_id"))).cast("int"),
    )
    return ranked.join(F.broadcast(totals), "source").select(
        "source", "key_rank", "patient_id", "row_count", (F.col("row_count") / F.col("_total")).alias("share")
    )


def monthly_claim_volume(feeds) -> DataFrame:
    """Raw rows and distinct claim ids per feed and month of the claim's date."""
    wide = feeds.claim_record.select(
        F.lit(WIDE).alias("source"), wide_claim_date().alias("d"), F.col("claim_number").alias("id")
    )
    header = feeds.claims_header.select(
        F.lit(HEADER).alias("source"), F.to_date("createdate").alias("d"), F.col("entityid").cast("string").alias("id")
    )
    normalized = feeds.claim_patient.select(
        F.lit(NORMALIZED).alias("source"), parse_iso_date("processdate").alias("d"), F.col("claimid").alias("id")
    )
    return (
        wide.unionByName(header)
        .unionByName(normalized)
        .where(F.col("d").isNotNull())
        .groupBy("source", year_month("d").alias("month"))
        .agg(F.count(F.lit(1)).alias("row_count"), F.count_distinct("id").alias("claims"))
    )


def service_lags(lines: DataFrame) -> DataFrame:
    """(service month, lag in days) of lines whose two text dates are valid."""
    start, done = parse_iso_date("servicestart"), parse_iso_date("processdate")
    return lines.select(
        year_month(start).alias("month"), F.datediff(done, start).cast("int").alias("lag")
    ).where(F.col("lag").isNotNull())


def processing_lag(lines: DataFrame, late_days: int = 90) -> DataFrame:
    """Exact lag percentiles per service month.

    Lags are first counted per (month, lag value); the number of distinct
    lag values is bounded by the calendar, so the cumulative counts that
    locate each percentile are computed over small per-month histograms.
    """
    hist = service_lags(lines).groupBy("month", "lag").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("month")
    cum = hist.select(
        "month",
        "lag",
        "_n",
        F.sum("_n").over(w.orderBy("lag").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(w).alias("_total"),
    )
    return cum.groupBy("month").agg(
        F.max("_total").alias("line_count"),
        F.min(F.when(F.col("_cum") >= F.col("_total") * 0.5, F.col("lag"))).alias("p50_lag"),
        F.min(F.when(F.col("_cum") >= F.col("_total") * 0.9, F.col("lag"))).alias("p90_lag"),
        F.max("lag").alias("max_lag"),
        F.sum(F.when(F.col("lag") > late_days, F.col("_n")).otherwise(F.lit(0))).cast("bigint").alias("late_lines"),
    ).select(
        "month",
        F.col("line_count").cast("bigint").alias("line_count"),
        F.col("p50_lag").cast("int").alias("p50_lag"),
        F.col("p90_lag").cast("int").alias("p90_lag"),
        F.col("max_lag").cast("int").alias("max_lag"),
        "late_lines",
    )


def approx_lag_quantiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th-percentile lag per service month."""
    q = F.percentile_approx("lag", [0.5, 0.9], accuracy)
    return service_lags(lines).groupBy("month").agg(
        F.count(F.lit(1)).alias("line_count"), q.alias("_q")
    ).select(
        "month",
        "line_count",
        F.col("_q")[0].cast("int").alias("p50_lag"),
        F.col("_q")[1].cast("int").alias("p90_lag"),
    )


def approx_provider_reach(claims: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Claim rows and approximate distinct patients per billing provider.

    The sketch of a provider grows with its patients up to 2^log_buckets
    registers (a standard error under 1 %), so small providers shuffle little.
    """
    keyed = claims.select("billing_pr_npi", wide_patient_id().alias("patient_id")).where(
        F.col("billing_pr_npi").isNotNull() & F.col("patient_id").isNotNull()
    )
    return keyed.groupBy("billing_pr_npi").agg(
        F.count(F.lit(1)).alias("claim_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", log_buckets)).alias("patients_estimate"),
    )

