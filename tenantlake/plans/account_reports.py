"""Jobs over the tenant account change log."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ..operators import accounts as AC
from ..operators import requests as R
from ..session import configure, run_dir, shared_root
from ..sources.stores import write_partitioned
from ..sources.config_tables import load_accounts, load_admins
from ..sources.tables import read_table, table_path

AS_OF = "2025-03-03 00:00:00"
NAME_CUTOFF = "2025-02-16 00:00:00"


def _changes(spark: SparkSession, base_dir: str) -> DataFrame:
    configure(spark)
    shared_root(spark)
    return read_table(spark, base_dir, "account_changes")


def _store(spark: SparkSession, df: DataFrame, job: str, name: str) -> DataFrame:
    """Write ``df`` as a new table version under the run folder; read it back."""
    out = os.path.join(run_dir(spark, job), name)
    df.write.parquet(out)
    return spark.read.parquet(out)


def account_insert_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts every insert row into an empty table. Accepted rows go to the
    accounts table, rejects (with every rule they break) to a separate
    output; the job returns both, flagged."""
    batch = AC.insert_batch(_changes(spark, base_dir))
    root = run_dir(spark, "account_insert_batch")
    write_partitioned(batch, root, ["accepted"])
    stored = spark.read.schema(batch.schema).parquet(root)
    return stored.select("change_seq", "account_id", "name", "country", "state", "city", "schema_id",
                         "schema_name", "created_at", "updated_at", "deleted", "deleted_at", "details",
                         "accepted", "violations")


def account_update_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """All updates applied as one batch to the accepted inserts."""
    return AC.update_batch(_changes(spark, base_dir))


def account_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current accounts table from the whole change log, written as a new
    table version, with a report of the changes the replay did not apply
    (repeated inserts, changes before an insert, ...) written beside it."""
    changes = _changes(spark, base_dir)
    root = run_dir(spark, "account_replay")
    AC.replay(changes).write.parquet(os.path.join(root, "accounts"))
    AC.replay_report(changes).write.parquet(os.path.join(root, "report"))
    return spark.read.parquet(os.path.join(root, "accounts")).select(*AC.TABLE_COLUMNS)


def account_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version each account has had, with its validity times."""
    return AC.history(_changes(spark, base_dir)).select(
        "change_seq", "version", "schema_id", "account_id", "name", "country", "state", "city", "schema_name",
        "details", "deleted", "valid_from", "valid_to", "current")


def account_replay_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of the changes a replay of the log does not apply, by kind."""
    return AC.replay_report(_changes(spark, base_dir))


def account_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules broken by each insert and update row."""
    return AC.change_violations(_changes(spark, base_dir))


def live_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts that are not soft-deleted."""
    table = AC.live(AC.replay(_changes(spark, base_dir)))
    return table.select("schema_id", "account_id", "name", "country", "city", "schema_name", "updated_at")


def purge_deleted_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accounts kept after purging those deleted over 7 days before the
    reporting date; the kept rows are written as a new table version."""
    kept = AC.purge_deleted(AC.replay(_changes(spark, base_dir)), AS_OF, 7)
    stored = _store(spark, kept, "purge_deleted_accounts", "accounts")
    return stored.select("schema_id", "account_id", "schema_name", "deleted", "deleted_at")


def live_name_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts after the cutoff, checked for names unused among live accounts."""
    return AC.live_name_unique(_changes(spark, base_dir), NAME_CUTOFF)


def account_details_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of the account details JSON."""
    return AC.details_fields(_changes(spark, base_dir))


def billing_contacts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Billing contact emails from the account details."""
    return AC.billing_contacts(_changes(spark, base_dir))


def tenant_activity_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Account changes by country, op and day with all subtotals."""
    return AC.activity_rollup(_changes(spark, base_dir))


def request_account_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily discovered-data requests per account, with whether it is live."""
    accounts = AC.live(AC.replay(_changes(spark, base_dir)))
    return R.request_account_activity(read_table(spark, base_dir, "proxy_requests"), accounts)


# Reference SQL (DuckDB) for the account reports that need no replay, used by the tests.

_CUT = "CASE WHEN length({c}) > {n} AND regexp_full_match(substr({c}, {n1}), ' +') THEN substr({c}, 1, {n}) ELSE {c} END"


def _len_ok(column: str, low: int, high: int) -> str:
    cut = _CUT.format(c=column, n=high, n1=high + 1)
    return f"coalesce(length({cut}) BETWEEN {low} AND {high}, false)"


ACCOUNT_VIOLATIONS_SQL = f"""
SELECT change_seq, op, v AS violations, len(v)::INT AS n_violations FROM (
  SELECT change_seq, op, list_sort(list_filter([
    CASE WHEN (op = 'insert' OR list_contains(set_columns, 'city')) AND NOT {_len_ok('city', 1, 256)} THEN 'city' END,
    CASE WHEN (op = 'insert' OR list_contains(set_columns, 'country')) AND NOT {_len_ok('country', 2, 2)} THEN 'country' END,
    CASE WHEN (op = 'insert' OR list_contains(set_columns, 'details')) AND details IS NOT NULL
              AND NOT json_valid(details) THEN 'details' END,
    CASE WHEN (op = 'insert' OR list_contains(set_columns, 'name')) AND NOT {_len_ok('name', 1, 256)} THEN 'name' END,
    CASE WHEN ((op = 'insert' AND coalesce(schema_name, '') <> '') OR (op = 'update' AND list_contains(set_columns, 'schema_name')))
              AND NOT coalesce(length({_CUT.format(c='schema_name', n=64, n1=65)}) <= 64
                               AND regexp_full_match({_CUT.format(c='schema_name', n=64, n1=65)}, '(?i)account_[0-9]+'), false)
         THEN 'schema_name' END,
    CASE WHEN (op = 'insert' OR list_contains(set_columns, 'state')) AND NOT {_len_ok('state', 1, 256)} THEN 'state' END
  ], lambda x: x IS NOT NULL)) AS v
  FROM account_changes WHERE op IN ('insert', 'update'))
"""

_DETAILS = """
d AS (SELECT change_seq, CASE WHEN json_valid(details) AND json_type(details::JSON) = 'OBJECT' THEN details::JSON END AS j,
             details FROM account_changes WHERE details IS NOT NULL)"""

ACCOUNT_DETAILS_FIELDS_SQL = "WITH " + _DETAILS + """,
f AS (SELECT change_seq, j IS NOT NULL AS parsed,
             CASE WHEN json_type(j, '$.tier') = 'VARCHAR' THEN j->>'$.tier' END AS tier,
             CASE WHEN json_type(j, '$.seats') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(j->>'$.seats' AS INT) END AS seats,
             CASE WHEN json_type(j, '$.contacts') = 'ARRAY' AND json_type(j, '$.contacts[0].email') = 'VARCHAR'
                  THEN j->>'$.contacts[0].email' END AS contact_email
      FROM d)
SELECT change_seq, parsed, tier, seats, contact_email,
       list_sort(list_filter([CASE WHEN seats IS NULL THEN 'seats' END, CASE WHEN tier IS NULL THEN 'tier' END],
                             lambda x: x IS NOT NULL)) AS missing
FROM f
"""

BILLING_CONTACTS_SQL = "WITH " + _DETAILS + """
SELECT change_seq, (i - 1)::INT AS position,
       CASE WHEN json_type(c, '$.email') = 'VARCHAR' THEN c->>'$.email' END AS email
FROM (SELECT change_seq, unnest(json_extract(j, '$.contacts[*]')) AS c,
             generate_subscripts(json_extract(j, '$.contacts[*]'), 1) AS i
      FROM d WHERE json_type(j, '$.contacts') = 'ARRAY')
WHERE json_type(c) = 'OBJECT' AND json_type(c, '$.role') = 'VARCHAR' AND c->>'$.role' = 'billing'
"""

TENANT_ACTIVITY_ROLLUP_SQL = """
SELECT country, op, day, (3 - grouping(country) - grouping(op) - grouping(day))::INT AS level, count(*) AS n_changes
FROM (SELECT country, op, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day FROM account_changes)
GROUP BY ROLLUP (country, op, day)
"""


def config_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounts table as exported by the operational database, brought to its
    declared types; ``cast_errors`` names the values that do not fit."""
    return load_accounts(configure(spark), {"parquet": table_path(base_dir, "accounts_dump")})


def admin_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The administrators table, loaded likewise."""
    return load_admins(configure(spark), {"parquet": table_path(base_dir, "admins_dump")})
