"""Exploratory statistics over distinct patient profiles.

Every job takes a profiles DataFrame (see ``plans.profiles``), so the same
report runs on all profiles, on a keyed sample, or on a balanced feature table
that carries the same demographic columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from anamnesis.functions import band, band_label, format_percent
from anamnesis.operators.ranking import top_k, top_n_per_group
from anamnesis.operators.reshape import complete_counts, domain_grid, exact_percent, frequency_table, union_all
from anamnesis.operators.stats import associations, box_stats, group_median
from anamnesis.plans.profiles import profiles, sampled_profiles
from anamnesis.plans.store import store_for


def _valid_age():
    return F.col("age").between(0, 120)


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles(store_for(spark, data_dir))


# ---------------------------------------------------------------- frequencies

def pathology_frequency_of(profs: DataFrame) -> DataFrame:
    """Pathology counts with percent of profiles having one, plus a total row."""
    table = frequency_table(profs, "pathology", count_name="profiles")
    return table.select("pathology", "is_total", "profiles", "percent")


def top_initial_evidence_of(profs: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent initial evidences, percent of all profiles (nulls included)."""
    total = profs.count()
    counts = profs.where(F.col("initial_evidence").isNotNull()).groupBy("initial_evidence").agg(
        F.count(F.lit(1)).alias("profiles"))
    ranked = top_k(counts, [F.desc("profiles"), F.asc("initial_evidence")], k)
    return ranked.select("rank", "initial_evidence", "profiles",
                         exact_percent(F.col("profiles"), F.lit(total)).alias("percent"))


def severity1_initial_evidence_table_of(profs: DataFrame, k: int = 18) -> DataFrame:
    """Initial-evidence frequency in the severity-1 cohort: the first k rows and a total row."""
    cohort = profs.where(F.col("severity") == 1)
    size = cohort.count()
    counts = cohort.where(F.col("initial_evidence").isNotNull()).groupBy("initial_evidence").agg(
        F.count(F.lit(1)).alias("profiles"))
    detail = top_k(counts, [F.desc("profiles"), F.asc("initial_evidence")], k).select(
        "rank", "initial_evidence", F.lit(False).alias("is_total"), "profiles",
        exact_percent(F.col("profiles"), F.lit(size)).alias("percent"))
    total = cohort.agg(F.count(F.lit(1)).alias("profiles")).select(
        F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("initial_evidence"),
        F.lit(True).alias("is_total"), "profiles", F.lit(100.0).alias("percent"))
    return detail.unionByName(total)


def initial_evidence_cohort_share_of(profs: DataFrame) -> DataFrame:
    """Severity-1 profiles per initial evidence as a percent of all profiles."""
    total = profs.count()
    counts = (profs.where((F.col("severity") == 1) & F.col("initial_evidence").isNotNull())
              .groupBy("initial_evidence").agg(F.count(F.lit(1)).alias("profiles")))
    pct = exact_percent(F.col("profiles"), F.lit(total))
    return counts.select("initial_evidence", "profiles", pct.alias("percent"),
                         format_percent(pct).alias("percent_text"))


def initial_evidence_term_weights_of(profs: DataFrame, k: int = 18) -> DataFrame:
    """Top-k initial evidences of the severity-1 cohort, weighted by the largest count."""
    counts = (profs.where((F.col("severity") == 1) & F.col("initial_evidence").isNotNull())
              .groupBy("initial_evidence").agg(F.count(F.lit(1)).alias("profiles")))
    top = top_k(counts, [F.desc("profiles"), F.asc("initial_evidence")], k)
    largest = F.max("profiles").over(Window.partitionBy())
    return top.select("initial_evidence", "profiles", (F.col("profiles") / largest).alias("weight"))


# ---------------------------------------------------------------- crosstabs

def age_band_severity_counts_of(profs: DataFrame, width: int = 5) -> DataFrame:
    """Zero-filled profile counts by age band and severity, bands 0 up to the largest age's band."""
    base = profs.where(_valid_age() & F.col("severity").isNotNull()).select(
        band("age", width).alias("band_start"), "severity")
    grid = domain_grid(base, band_start=F.sequence(F.lit(0), F.max("band_start"), F.lit(width)),
                       severity=F.collect_set("severity"))
    counts = complete_counts(base, ["band_start", "severity"], grid, name="profiles")
    return counts.select("band_start", band_label("band_start", width).alias("band_label"), "severity",
                         "profiles")


def age_band_severity_shares_of(profs: DataFrame, width: int = 5) -> DataFrame:
    """Severity mix of each age band as shares of the band's profiles."""
    counts = age_band_severity_counts_of(profs, width)
    band_total = F.sum("profiles").over(Window.partitionBy("band_start"))
    return counts.select("band_start", "severity",
                         F.when(band_total > 0, F.col("profiles") / band_total).alias("share"))


def crosstab_pathology_sex_of(profs: DataFrame) -> DataFrame:
    """Zero-filled profile counts for every occurring (pathology, sex) pair."""
    base = profs.where(F.col("pathology").isNotNull() & F.col("sex").isNotNull()).select("pathology", "sex")
    present = profs.select("pathology", "sex")
    grid = domain_grid(present, pathology=F.collect_set("pathology"), sex=F.collect_set("sex"))
    return complete_counts(base, ["pathology", "sex"], grid, name="profiles")


# ---------------------------------------------------------------- medians and box statistics

def median_age_by_pathology_band_of(profs: DataFrame, width: int = 5) -> DataFrame:
    base = profs.where(_valid_age() & F.col("pathology").isNotNull()).withColumn("band_start", band("age", width))
    med = group_median(base, ["pathology", "band_start"], "age", name="median_age")
    return med.select("pathology", "band_start", F.col("n").alias("profiles"), "median_age")


def median_age_by_severity_decade_of(profs: DataFrame, width: int = 10) -> DataFrame:
    base = profs.where(_valid_age() & F.col("severity").isNotNull()).withColumn("band_start", band("age", width))
    med = group_median(base, ["severity", "band_start"], "age", name="median_age")
    return med.select("severity", "band_start", band_label("band_start", width, "inclusive").alias("band_label"),
                      F.col("n").alias("profiles"), "median_age")


def top5_pathologies_by_median_age_of(profs: DataFrame, n: int = 5) -> DataFrame:
    groups = median_age_by_pathology_band_of(profs)
    top = top_n_per_group(groups, ["band_start"], [F.desc("median_age"), F.asc("pathology")], n)
    return top.select("band_start", "rank", "pathology", "median_age")


def age_box_stats_by_severity_of(profs: DataFrame) -> DataFrame:
    base = profs.where(_valid_age() & F.col("severity").isNotNull())
    stats = box_stats(base, "severity", "age")
    return stats.select("severity", F.col("profiles").cast("bigint"), "q1", "median", "q3",
                        F.col("whisker_low").cast("int"), F.col("whisker_high").cast("int"),
                        F.col("outliers").cast("bigint"))


def age_box_stats_by_pathology_of(profs: DataFrame) -> DataFrame:
    """Box statistics of age for the pathologies among the five oldest of some age band, over all their profiles."""
    standing_out = top5_pathologies_by_median_age_of(profs).select("pathology").distinct()
    stats = box_stats(profs.where(_valid_age()).join(standing_out, on="pathology", how="left_semi"), "pathology", "age")
    return stats.select("pathology", F.col("profiles").cast("bigint"), "q1", "median", "q3",
                        F.col("whisker_low").cast("int"), F.col("whisker_high").cast("int"),
                        F.col("outliers").cast("bigint"))


def association_matrix_of(profs: DataFrame) -> DataFrame:
    return associations(profs, ["age", "severity"], ["sex", "pathology", "initial_evidence"])


# ---------------------------------------------------------------- the full report

def exploration_report(profs: DataFrame, with_associations: bool = False) -> DataFrame:
    """Every exploration table as one long report: (section, key_a, key_b, metric, value)."""
    def part(section, df, key_a, key_b, metrics):
        return df.select(F.lit(section).alias("section"),
                         (F.col(key_a).cast("string") if key_a else F.lit(None).cast("string")).alias("key_a"),
                         (F.col(key_b).cast("string") if key_b else F.lit(None).cast("string")).alias("key_b"),
                         F.explode(F.array(*[F.struct(F.lit(m).alias("metric"),
                                                      F.col(m).cast("double").alias("value"))
                                             for m in metrics])).alias("m")).select(
            "section", "key_a", "key_b", "m.metric", "m.value")
    pieces = [
        part("pathology_frequency", pathology_frequency_of(profs), "pathology", "is_total",
             ["profiles", "percent"]),
        part("top_initial_evidence", top_initial_evidence_of(profs), "rank", "initial_evidence",
             ["profiles", "percent"]),
        part("severity1_initial_evidence", severity1_initial_evidence_table_of(profs), "rank",
             "initial_evidence", ["profiles", "percent"]),
        part("initial_evidence_cohort_share", initial_evidence_cohort_share_of(profs), "initial_evidence", None,
             ["profiles", "percent"]),
        part("age_band_severity_counts", age_band_severity_counts_of(profs), "band_start", "severity",
             ["profiles"]),
        part("age_band_severity_shares", age_band_severity_shares_of(profs), "band_start", "severity",
             ["share"]),
        part("median_age_by_pathology_band", median_age_by_pathology_band_of(profs), "pathology", "band_start",
             ["profiles", "median_age"]),
        part("median_age_by_severity_decade", median_age_by_severity_decade_of(profs), "severity",
             "band_start", ["profiles", "median_age"]),
        part("top5_pathologies_by_median_age", top5_pathologies_by_median_age_of(profs), "band_start",
             "pathology", ["rank", "median_age"]),
        part("age_box_stats_by_severity", age_box_stats_by_severity_of(profs), "severity", None,
             ["profiles", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"]),
        part("crosstab_pathology_sex", crosstab_pathology_sex_of(profs), "pathology", "sex", ["profiles"]),
        part("initial_evidence_term_weights", initial_evidence_term_weights_of(profs), "initial_evidence", None,
             ["profiles", "weight"]),
    ]
    if with_associations:
        pieces.append(part("association_matrix", association_matrix_of(profs), "column_a", "column_b",
                           ["value"]))
    return union_all(pieces)


# ---------------------------------------------------------------- jobs over all profiles

def pathology_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of pathologies over distinct profiles with a total row."""
    return pathology_frequency_of(_profiles(spark, data_dir))


def top_initial_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most frequent initial evidences over distinct profiles."""
    return top_initial_evidence_of(_profiles(spark, data_dir))


def severity1_initial_evidence_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial evidences of the severity-1 cohort: first 18 rows and a total."""
    return severity1_initial_evidence_table_of(_profiles(spark, data_dir))


def initial_evidence_cohort_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity-1 profiles per initial evidence as a percent of all profiles."""
    return initial_evidence_cohort_share_of(_profiles(spark, data_dir))


def initial_evidence_term_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word-cloud weights of the severity-1 cohort's initial evidences."""
    return initial_evidence_term_weights_of(_profiles(spark, data_dir))


def age_band_severity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled crosstab of profiles by five-year age band and severity."""
    return age_band_severity_counts_of(_profiles(spark, data_dir))


def age_band_severity_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity mix within each five-year age band."""
    return age_band_severity_shares_of(_profiles(spark, data_dir))


def crosstab_pathology_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled profile counts by pathology and sex."""
    return crosstab_pathology_sex_of(_profiles(spark, data_dir))


def median_age_by_pathology_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age per pathology and five-year band."""
    return median_age_by_pathology_band_of(_profiles(spark, data_dir))


def median_age_by_severity_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median age per severity and ten-year band."""
    return median_age_by_severity_decade_of(_profiles(spark, data_dir))


def top5_pathologies_by_median_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-year band, the five pathologies with the highest median age."""
    return top5_pathologies_by_median_age_of(_profiles(spark, data_dir))


def age_box_stats_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age per severity."""
    return age_box_stats_by_severity_of(_profiles(spark, data_dir))


def age_box_stats_by_pathology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of age for the pathologies that stand out in some age band."""
    return age_box_stats_by_pathology_of(_profiles(spark, data_dir))


def association_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-pairs association matrix of the profile columns."""
    return association_matrix_of(_profiles(spark, data_dir))


def exploratory_report(spark: SparkSession, data_dir: str, fraction: float = 0.15, seed: int = 42) -> DataFrame:
    """The whole exploration over the deduplicated 15 percent sample, as one long report."""
    return exploration_report(sampled_profiles(store_for(spark, data_dir), fraction, seed))
