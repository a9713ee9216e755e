"""Plans that validate, deduplicate and summarise an existing submission."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from helpsift.jobs import submissions as jobs
from helpsift.operators import submissions
from helpsift.plans import sql
from helpsift.plans.tables import Tables

_SUBMISSION_ROWS_SQL = (
    "(SELECT line_no, review_id, probability_helpful AS p FROM submission_rows)"
)


def submission_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each validation rule. Failures are reported through ``passed`` and warnings, not raised."""
    return jobs.check_submission(
        spark, Tables(spark, data_dir).path("submission_rows"), stop_on_failure=False
    )


SUBMISSION_CHECKS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS check_name, count(*) AS violations, min(line_no) AS first_line_no, count(*) = 0 AS passed
    FROM {_SUBMISSION_ROWS_SQL} s WHERE {violation_condition}
    """
    for name, violation_condition in {
        "null_id": "review_id IS NULL",
        "null_probability": "p IS NULL",
        "below_zero": "p < 0",
        "above_one": "p > 1",
        "repeated_id": "line_no > (SELECT min(line_no) FROM submission_rows WHERE review_id = s.review_id)",
    }.items()
)


def submission_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the submission, keeping the first row for each ID."""
    tables = Tables(spark, data_dir)
    merged = jobs.clean_submission(
        spark, tables.path("submission_rows"), tables.output("cleaned.csv"), "first"
    )
    return submissions.choose_scores(merged, "first")


SUBMISSION_CLEAN_SQL = """
SELECT review_id, line_no, probability_helpful FROM submission_rows
QUALIFY line_no = min(line_no) OVER (PARTITION BY review_id)
"""


def submission_merge_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last and average score for each ID, and write the averages to a CSV file."""
    tables = Tables(spark, data_dir)
    merged = jobs.clean_submission(
        spark, tables.path("submission_rows"), tables.output("averaged.csv"), "average"
    )
    return merged.drop("first_probability")


SUBMISSION_MERGE_DUPLICATES_SQL = f"""
SELECT review_id, count(*) AS copies, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    arg_max_null(p, line_no) AS last_probability, avg(p) AS mean_probability
FROM {_SUBMISSION_ROWS_SQL} GROUP BY review_id
"""


def submission_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the submission's row count, duplicate count and exact score statistics."""
    tables = Tables(spark, data_dir)
    return jobs.summarise_submission(
        spark, tables.path("submission_rows"), tables.output("analysis")
    )


SUBMISSION_STATISTICS_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT review_id) AS unique_ids, total_rows - unique_ids AS duplicates,
    count(*) FILTER (p < 0 OR p > 1) AS out_of_range, avg(p) AS mean_score, stddev_samp(p) AS std_score,
    min(p) AS min_score, quantile_cont(p, 0.25) AS q25, quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q75,
    quantile_cont(p, 0.9) AS q90, max(p) AS max_score
FROM {_SUBMISSION_ROWS_SQL}
"""


def duplicate_id_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often IDs repeat and how many rows deduplication would remove."""
    return submissions.repeat_profile(Tables(spark, data_dir).read("submission_rows"))


DUPLICATE_ID_PROFILE_SQL = """
SELECT copies, count(*) AS id_count, (copies - 1) * count(*) AS surplus_rows,
    100 * surplus_rows / (SELECT count(review_id) FROM submission_rows) AS surplus_percentage,
    min(review_id) AS example_id
FROM (SELECT review_id, count(*) AS copies FROM submission_rows WHERE review_id IS NOT NULL GROUP BY review_id)
GROUP BY copies
"""


def submission_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report test set coverage and the number of unknown IDs for a submission whose IDs are ASINs."""
    tables = Tables(spark, data_dir)
    return submissions.coverage(
        tables.read("submission_rows"), tables.read("test_reviews"), "asin"
    )


SUBMISSION_COVERAGE_SQL = """
SELECT test_rows, submitted AS submission_rows, 100 * submitted / nullif(test_rows, 0) AS row_coverage, test_ids,
    covered_ids, test_ids - covered_ids AS missing_ids, submitted_ids - covered_ids AS unknown_ids,
    100 * covered_ids / nullif(test_ids, 0) AS id_coverage
FROM (
    SELECT count(*) AS test_rows, count(DISTINCT asin) AS test_ids,
        count(DISTINCT asin) FILTER (asin IN (SELECT review_id FROM submission_rows)) AS covered_ids,
        (SELECT count(*) FROM submission_rows) AS submitted,
        (SELECT count(DISTINCT review_id) FROM submission_rows) AS submitted_ids
    FROM test_reviews
)
"""


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted scores in 50 equal-width bins over their observed range."""
    return submissions.histogram(Tables(spark, data_dir).read("submission_rows"))


SCORE_HISTOGRAM_SQL = f"""
WITH scores AS (
    SELECT p, if(min(p) OVER () = max(p) OVER (), 0.5, 0) AS room,
        min(p) OVER () - room AS lo, max(p) OVER () + room AS hi
    FROM {_SUBMISSION_ROWS_SQL} WHERE p IS NOT NULL
), bins AS (SELECT lo, hi, unnest(range(50))::INT AS bin_no FROM (SELECT DISTINCT lo, hi FROM scores))
SELECT bin_no, b.lo + (b.hi - b.lo) * bin_no / 50 AS lower_edge, b.lo + (b.hi - b.lo) * (bin_no + 1) / 50 AS upper_edge,
    count(p) AS row_count
FROM bins b LEFT JOIN scores s ON bin_no = least(floor((p - s.lo) / (s.hi - s.lo) * 50), 49) GROUP BY ALL
"""


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the submitted scores in four confidence bands and in the two predicted classes."""
    return submissions.bands(Tables(spark, data_dir).read("submission_rows"))


SCORE_BANDS_SQL = f"""
WITH sizes AS (
    UNPIVOT (
        SELECT count(*) FILTER (p >= 0 AND p <= 0.3) AS "Low", count(*) FILTER (p > 0.3 AND p <= 0.5) AS "Medium-Low",
            count(*) FILTER (p > 0.5 AND p <= 0.7) AS "Medium-High", count(*) FILTER (p > 0.7 AND p <= 1) AS "High",
            count(*) FILTER (p >= 0.5) AS "Helpful", count(*) FILTER (p < 0.5 OR p IS NULL) AS "Not Helpful"
        FROM {_SUBMISSION_ROWS_SQL}
    ) ON COLUMNS(*) INTO NAME band VALUE row_count
)
SELECT if(band LIKE '%Helpful', 'two_way', 'four_bands') AS scheme, band, row_count,
    {sql.safe_divide("100 * row_count", "sum(row_count) OVER (PARTITION BY scheme)")} AS percentage
FROM sizes
"""


def score_cdf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact cumulative distribution of the submitted scores."""
    return submissions.cumulative_shares(
        Tables(spark, data_dir).read("submission_rows")
    )


SCORE_CDF_SQL = f"""
SELECT p AS score, count(*) AS row_count, (sum(count(*)) OVER (ORDER BY p))::BIGINT AS cumulative_count,
    cumulative_count / sum(count(*)) OVER () AS cumulative_share
FROM {_SUBMISSION_ROWS_SQL} WHERE p IS NOT NULL GROUP BY p
"""
