"""Administrator allowlists and sign-ins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequences import ordered_scan

LIST_SETTINGS = ["admin_emails", "extra_admin_emails"]
MAX_EMAIL_LEN = 1024


def strip_blanks(text: Column) -> Column:
    """``text`` without leading and trailing white space (tabs and line breaks too)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def listed_emails(params: DataFrame, settings=LIST_SETTINGS) -> DataFrame:
    """One row per email listed in a stack's admin list setting:
    ``(email, stack_name, updated_at)``. Lists are split on commas, white
    space runs collapse to one space, ends are trimmed, blanks dropped; case
    and quotes are kept."""
    rows = params.filter(F.col("name").isin(*settings) & F.col("value").isNotNull())
    pieces = rows.select("stack_name", "updated_at", F.explode(F.split("value", ",", -1)).alias("piece"))
    email = strip_blanks(F.regexp_replace("piece", r"\s+", " "))
    return pieces.select(email.alias("email"), "stack_name", "updated_at").filter(F.col("email") != "")


def allowlist(params: DataFrame) -> DataFrame:
    """The administrators table: each listed email once."""
    return listed_emails(params).groupBy("email").agg(
        F.min("updated_at").alias("first_listed"),
        F.count_distinct("stack_name").alias("n_stacks"),
    ).select("email", "first_listed", "n_stacks", F.lit(False).alias("deleted"),
             (F.length("email") > MAX_EMAIL_LEN).alias("too_long"))


def check_logins(logins: DataFrame, emails: DataFrame) -> DataFrame:
    """Every sign-in with its trimmed email and whether that email is listed.

    ``emails`` is deduplicated first, so the join can never repeat a sign-in;
    Spark broadcasts it only when its measured size is under the threshold.
    """
    listed = emails.select("email").distinct().withColumn("listed", F.lit(True))
    cleaned = logins.withColumn("email_clean", strip_blanks(F.col("email")))
    return cleaned.join(listed, cleaned["email_clean"] == listed["email"], "left").select(
        *[cleaned[c] for c in cleaned.columns], F.coalesce(listed["listed"], F.lit(False)).alias("listed"))


def admins_by_domain(emails: DataFrame) -> DataFrame:
    """Per email domain, its distinct emails sorted (code point order) and
    joined by spaces.

    The sort is spread out: emails are range-partitioned by (domain, email),
    each partition sorts and joins its own run of a domain, and a domain's
    list is then the concatenation of its runs in partition order, so a
    domain holding most emails is sorted by many tasks, not one.
    """
    at = F.instr("email", "@")
    domain = F.when(at > 0, F.substring_index("email", "@", -1)).otherwise(F.lit(""))
    distinct = emails.select(domain.alias("domain"), "email").distinct()
    n = max(1, int(distinct.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranged = distinct.repartitionByRange(n, "domain", "email").select(
        "domain", "email", F.spark_partition_id().alias("_part"))
    runs = ranged.groupBy("domain", "_part").agg(
        F.array_join(F.array_sort(F.collect_list("email")), " ").alias("_run"),
        F.count(F.lit(1)).alias("_n"))
    return runs.groupBy("domain").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_part", "_run"))), lambda r: r["_run"]),
                     " ").alias("members"),
        F.sum("_n").alias("n_members"),
    )


def login_sessions(logins: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions per trimmed email: a sign-in more than ``gap_minutes`` after
    the previous one starts a new session."""
    rows = logins.withColumn("email_clean", strip_blanks(F.col("email"))).filter(
        F.col("email_clean").isNotNull()).select("email_clean", "login_id", "ts", "success")
    keys, order = ["email_clean"], ["ts", "login_id"]
    rows = ordered_scan(rows, keys, order, lags={"prev_ts": "ts"})
    gap_us = F.unix_micros("ts") - F.unix_micros("prev_ts")
    starts = F.col("prev_ts").isNull() | (gap_us > gap_minutes * 60 * 1_000_000)
    rows = ordered_scan(rows, keys, order, sums={"session_no": starts.cast("bigint")})
    return rows.groupBy("email_clean", "session_no").agg(
        F.min("ts").alias("session_start"), F.max("ts").alias("session_end"),
        F.count(F.lit(1)).alias("n_logins"),
        F.count_if(F.col("success") == F.lit(False)).alias("n_failed"),
    ).drop("session_no")
