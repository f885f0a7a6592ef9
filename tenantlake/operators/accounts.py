"""The governed tenant accounts table, maintained from its change log.

Change rows are ``(change_seq, ts, op, account_id, name, country, state,
city, schema_name, schema_id, created_at, deleted, deleted_at, details,
set_columns)`` with ``op`` one of insert, update, delete. The table's rules:

* defaults -- a missing id is generated; ``created_at = updated_at = ts``;
  ``deleted`` is forced to false; ``schema_id`` comes from a sequence; a
  NULL or empty ``schema_name`` becomes the prefix plus ``schema_id``;
* values -- name, state, city 1 to 256 characters; country exactly 2;
  schema name at most 64 and the prefix plus digits in any case; details
  NULL or valid JSON; too-long values whose excess is spaces are cut;
* keys -- id and schema name are unique; a deleted row still holds both;
* updates -- ``created_at``, ``schema_id`` and ``schema_name`` are pinned;
  ``updated_at`` moves on every applied change; an update whose result
  breaks a value rule is ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import json as J
from ..functions import validation as V
from ..functions.timecols import ts_literal, utc_day
from .documents import extract_fields, select_entries
from .lineage import cut
from .sequences import ordered_scan

SCHEMA_PREFIX = "account_"
ID_NAMESPACE = "account_changes"

# Columns an update may set, and columns it may list but never changes.
SETTABLE = ["name", "country", "state", "city", "details", "deleted", "deleted_at"]
PINNED = ["created_at", "schema_id", "schema_name"]

# Value rules by column: (lowest, highest) length.
LENGTH_RULES = {"name": (1, 256), "country": (2, 2), "state": (1, 256), "city": (1, 256)}

TABLE_COLUMNS = ["schema_id", "account_id", "name", "country", "state", "city", "schema_name",
                 "details", "created_at", "updated_at", "deleted", "deleted_at"]


def generated_id(seq: Column, namespace: str = ID_NAMESPACE) -> Column:
    """A UUID-shaped id derived from the change's sequence number, so a replay
    or a recomputed plan yields the same id."""
    h = F.md5(F.concat(F.lit(namespace + "/"), seq.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))


def first_insert_seq(changes: DataFrame) -> int | None:
    """The sequence's origin: the least change_seq of an insert."""
    return changes.filter(F.col("op") == "insert").agg(F.min("change_seq")).first()[0]


def value_checks(prefix: str = SCHEMA_PREFIX) -> dict[str, Column]:
    """Checks of a full row (names are the rule names)."""
    checks = {c: V.length_ok(F.col(c), lo, hi) for c, (lo, hi) in LENGTH_RULES.items()}
    checks["schema_name"] = V.schema_name_ok(F.col("schema_name"), prefix)
    checks["details"] = V.json_ok(F.col("details"))
    return checks


def cut_values(df: DataFrame) -> DataFrame:
    """Apply the length cut to every bounded column."""
    cuts = {c: V.cut_to_limit(F.col(c), hi) for c, (_, hi) in LENGTH_RULES.items()}
    cuts["schema_name"] = V.cut_to_limit(F.col("schema_name"), 64)
    return df.withColumns(cuts)


def prepare_inserts(changes: DataFrame, origin: int | None, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """Insert rows with defaults, derived schema names, cut values and the
    value rules they break (``violations``)."""
    origin = 1 if origin is None else origin
    ins = changes.filter(F.col("op") == "insert")
    schema_id = (F.col("change_seq") - F.lit(origin) + 1).cast("bigint")
    derived = F.concat(F.lit(prefix), schema_id.cast("string"))
    ins = ins.withColumns({
        "schema_id": schema_id,
        "account_id": F.coalesce(F.col("account_id"), generated_id(F.col("change_seq"))),
        "schema_name": F.when(F.col("schema_name").isNull() | (F.col("schema_name") == ""), derived)
        .otherwise(F.col("schema_name")),
        "created_at": F.col("ts"),
        "updated_at": F.col("ts"),
        "deleted": F.lit(False),
    })
    ins = ins.withColumn("violations", V.violations(value_checks(prefix)))
    return cut_values(ins)


def accept_unique(rows: DataFrame, keys=("account_id", "schema_name"), seq: str = "change_seq") -> DataFrame:
    """Rows (all passing their value rules) kept under unique ``keys`` in
    ``seq`` order: a row is accepted when no earlier *accepted* row shares
    any of its keys. Returns ``rows`` with ``accepted``.

    Solved in rounds: a row earliest in every one of its key groups among the
    undecided rows is accepted, and undecided rows sharing a key with a row
    accepted this round are rejected. Each round settles at least the
    earliest undecided row; each round's remainder is checkpointed.
    """
    keys = list(keys)
    undecided = cut(rows.select(seq, *keys))
    accepted_parts = []
    while undecided.limit(1).count() > 0:
        firsts = undecided
        for k in keys:
            firsts = firsts.join(undecided.groupBy(k).agg(F.min(seq).alias(f"_min_{k}")), k)
        cond = None
        for k in keys:
            c = F.col(seq) == F.col(f"_min_{k}")
            cond = c if cond is None else cond & c
        newly = cut(firsts.filter(cond).select(seq, *keys))
        accepted_parts.append(newly)
        rest = undecided.join(newly.select(seq), seq, "left_anti")
        for k in keys:
            rest = rest.join(newly.select(k), k, "left_anti")
        undecided = cut(rest)
    if accepted_parts:
        accepted = accepted_parts[0]
        for part in accepted_parts[1:]:
            accepted = accepted.unionByName(part)
        flags = accepted.select(seq, F.lit(True).alias("accepted"))
    else:
        flags = rows.sparkSession.createDataFrame([], f"{seq} long, accepted boolean")
    out = rows.join(flags, seq, "left")
    return out.withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))


def decide_inserts(changes: DataFrame, origin: int | None, prefix: str = SCHEMA_PREFIX,
                   held: DataFrame | None = None) -> DataFrame:
    """Insert rows with their value violations and ``accepted``. ``held``
    (optional) holds the ids and schema names of rows already in the table."""
    ins = prepare_inserts(changes, origin, prefix)
    valid = ins.filter(F.size("violations") == 0)
    if held is not None:
        valid = valid.join(held.select("account_id"), "account_id", "left_anti").join(
            held.select("schema_name"), "schema_name", "left_anti")
    decided = accept_unique(valid)
    out = ins.join(decided.select("change_seq", "accepted"), "change_seq", "left")
    return out.withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False)))


def insert_batch(changes: DataFrame, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """All insert rows into an empty table: accepted rows and rejects. A
    reject lists the value rules it breaks, sorted; a row passing them but
    rejected for a key names the first key, in declared order, that an
    earlier accepted row holds."""
    decided = decide_inserts(changes, first_insert_seq(changes), prefix)
    winners = decided.filter("accepted").select("change_seq", "account_id", "schema_name")
    by_id = winners.select("account_id", F.col("change_seq").alias("_id_seq"))
    by_name = winners.select("schema_name", F.col("change_seq").alias("_name_seq"))
    out = decided.join(by_id, "account_id", "left").join(by_name, "schema_name", "left")
    # Keys are checked in declared order, only for rows passing the value
    # rules: a repeated id first, then a repeated schema name.
    dup_id = F.coalesce(F.col("_id_seq") < F.col("change_seq"), F.lit(False))
    dup_name = F.coalesce(F.col("_name_seq") < F.col("change_seq"), F.lit(False))
    key_rule = F.when(dup_id, F.lit("duplicate_id")).when(dup_name, F.lit("duplicate_schema_name"))
    passes_values = F.size("violations") == 0
    found = F.when(passes_values & ~F.col("accepted") & key_rule.isNotNull(), F.array(key_rule)).otherwise(
        F.col("violations"))
    return out.select(
        "change_seq", "account_id", "name", "country", "state", "city", "schema_id", "schema_name",
        "created_at", "updated_at", "deleted", "deleted_at", "details", "accepted",
        F.array_sort(found).alias("violations"),
    )


def _update_value_ok(column: str) -> Column:
    value = F.col(column)
    if column in LENGTH_RULES:
        lo, hi = LENGTH_RULES[column]
        return V.length_ok(value, lo, hi)
    if column == "details":
        return V.json_ok(value)
    return F.lit(True)


def _sets(column: str) -> Column:
    return F.coalesce(F.array_contains(F.col("set_columns"), column), F.lit(False))


def update_is_valid() -> Column:
    """An update's result keeps every value rule: since the current row always
    does, it is enough that each value the update sets does."""
    ok = F.lit(True)
    for c in SETTABLE:
        ok = ok & (~_sets(c) | _update_value_ok(c))
    return ok


def applied_changes(changes: DataFrame, created: DataFrame) -> DataFrame:
    """Updates and deletes that take effect: those after their account's
    creating insert (``insert_seq`` of ``created``) that keep the value rules."""
    changed = changes.filter(F.col("op").isin("update", "delete") & F.col("account_id").isNotNull())
    changed = cut_values(changed.drop("schema_id", "schema_name", "created_at")
                         .withColumn("schema_name", F.lit(None).cast("string")))
    later = changed.join(created.select("account_id", "insert_seq"), "account_id").filter(
        F.col("insert_seq").isNull() | (F.col("change_seq") > F.col("insert_seq")))
    return later.filter((F.col("op") == "delete") | update_is_valid())


def _new_values() -> dict[str, tuple[Column, Column]]:
    """Per settable column: the value an applied change gives it, and whether
    the change sets it."""
    is_delete = F.col("op") == "delete"
    new = {c: (F.col(c), ~is_delete & _sets(c)) for c in SETTABLE}
    new["deleted"] = F.when(is_delete, F.lit(True)).otherwise(F.col("deleted")), is_delete | _sets("deleted")
    new["deleted_at"] = F.when(is_delete, F.col("ts")).otherwise(F.col("deleted_at")), is_delete | _sets("deleted_at")
    return new


def replay(changes: DataFrame, prefix: str = SCHEMA_PREFIX, base: DataFrame | None = None,
           origin: int | None = None) -> DataFrame:
    """Fold a change log into the current table (deleted rows included).

    ``base`` is the table before the log (none: empty); ``origin`` the
    sequence's origin (none: the log's first insert). Updates and deletes
    apply only after the row's creating insert. Each settable column ends
    with the value of the last applied change that sets it; all columns
    reduce in one aggregation per account, which Spark combines partially
    before the shuffle, so a heavily updated account costs no more than the
    others.
    """
    origin = first_insert_seq(changes) if origin is None else origin
    decided = decide_inserts(changes, origin, prefix, held=base)
    created = decided.filter("accepted").select(*TABLE_COLUMNS, F.col("change_seq").alias("insert_seq"))
    if base is not None:
        created = created.unionByName(base.select(*TABLE_COLUMNS, F.lit(None).cast("long").alias("insert_seq")))
    seq = F.col("change_seq")
    aggs = [F.max_by(F.col("ts"), seq).alias("_updated_at")]
    for c, (value, sets) in _new_values().items():
        aggs.append(F.max_by(F.struct(value.alias("v")), F.when(sets, seq)).alias(f"_set_{c}"))
    applied = applied_changes(changes, created)
    latest = applied.groupBy("account_id").agg(*aggs)
    table = created.join(latest, "account_id", "left")
    cols = []
    for c in TABLE_COLUMNS:
        if c in SETTABLE:
            cols.append(F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v"))
                        .otherwise(F.col(c)).alias(c))
        elif c == "updated_at":
            cols.append(F.coalesce(F.col("_updated_at"), F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return table.select(*cols)


def history(changes: DataFrame, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """Every version of every account: one row per change that a replay of the
    log applies, with the account's values after it and the time until the
    account's next version.

    A column keeps the value of the last change that set it. A busy account's
    versions spread over many tasks.
    """
    decided = decide_inserts(changes, first_insert_seq(changes), prefix).filter("accepted")
    created = cut(decided.select(*TABLE_COLUMNS, F.col("change_seq").alias("insert_seq")))
    columns = ["schema_id", "schema_name", *SETTABLE]

    def boxed(value: Column) -> Column:
        return F.struct(value.alias("v"))

    first = created.select("account_id", F.col("insert_seq").alias("change_seq"), F.col("created_at").alias("valid_from"),
                           *[boxed(F.col(c)).alias(c) for c in columns])
    later = applied_changes(changes, created).select(
        "account_id", "change_seq", F.col("ts").alias("valid_from"),
        *[F.when(sets, boxed(value)).alias(c) for c, (value, sets) in _new_values().items()])
    rows = first.unionByName(later, allowMissingColumns=True)
    rows = ordered_scan(
        rows, ["account_id"], ["change_seq"], sums={"version": F.lit(1)}, lasts={c: F.col(c) for c in columns},
        leads={"next_seq": "change_seq", "valid_to": "valid_from"})
    return rows.select(
        "change_seq", F.col("version").cast("int").alias("version"), "account_id", *[F.col(c)["v"].alias(c) for c in columns],
        "valid_from", "valid_to", F.col("next_seq").isNull().alias("current"))


def replay_report(changes: DataFrame, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """What a replay did not apply, counted by kind:

    * ``repeat_insert`` -- a valid insert for an id that already had a row;
    * ``rejected_insert`` -- an insert that broke a value rule or whose
      schema name was held;
    * ``change_before_insert`` -- an update or delete of an id before its
      creating insert;
    * ``change_without_account`` -- an update or delete of an id never created;
    * ``rejected_update`` -- an update after creation whose result broke a rule.
    """
    decided = decide_inserts(changes, first_insert_seq(changes), prefix)
    created = decided.filter("accepted").select("account_id", F.col("change_seq").alias("_created_seq"))
    ins = decided.join(created, "account_id", "left")
    ins_kind = (
        F.when(F.col("accepted"), F.lit(None))
        .when((F.size("violations") == 0) & (F.col("_created_seq") < F.col("change_seq")), F.lit("repeat_insert"))
        .otherwise(F.lit("rejected_insert"))
    )
    changed = changes.filter(F.col("op").isin("update", "delete")).join(created, "account_id", "left")
    changed = cut_values(changed.drop("schema_name").withColumn("schema_name", F.lit(None).cast("string")))
    change_kind = (
        F.when(F.col("_created_seq").isNull(), F.lit("change_without_account"))
        .when(F.col("change_seq") < F.col("_created_seq"), F.lit("change_before_insert"))
        .when((F.col("op") == "update") & ~update_is_valid(), F.lit("rejected_update"))
    )
    kinds = ins.select(ins_kind.alias("kind")).unionByName(changed.select(change_kind.alias("kind")))
    return kinds.filter(F.col("kind").isNotNull()).groupBy("kind").agg(F.count(F.lit(1)).alias("n_changes"))


def soft_delete(table: DataFrame, keys: DataFrame, now: str, key: str = "account_id") -> DataFrame:
    """Mark the rows whose ``key`` is in ``keys`` deleted at ``now``. Being an
    update, it moves ``updated_at`` too. ``keys`` is reduced to distinct
    values first, so the join never repeats a row."""
    hit = keys.select(key).distinct().withColumn("_hit", F.lit(True))
    at = ts_literal(now)
    marked = table.join(hit, key, "left")
    on = F.coalesce(F.col("_hit"), F.lit(False))
    return marked.select(*[
        (F.when(on, F.lit(True)).otherwise(F.col(c)) if c == "deleted"
         else F.when(on, at).otherwise(F.col(c)) if c in ("deleted_at", "updated_at")
         else F.col(c)).alias(c)
        for c in table.columns])


def live(table: DataFrame) -> DataFrame:
    """Rows not soft-deleted (a NULL ``deleted`` counts as live)."""
    return table.filter(~F.col("deleted").eqNullSafe(True))


def is_purged(as_of: str, grace_days: int) -> Column:
    """Deleted (flag true, time known) before ``as_of - grace``."""
    cutoff = ts_literal(as_of) - F.expr(f"INTERVAL {int(grace_days)} DAYS")
    return F.col("deleted").eqNullSafe(True) & F.col("deleted_at").isNotNull() & (F.col("deleted_at") < cutoff)


def purge_deleted(table: DataFrame, as_of: str, grace_days: int) -> DataFrame:
    """Drop the rows that ``is_purged`` selects."""
    return table.filter(~is_purged(as_of, grace_days))


def update_batch(changes: DataFrame, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """Apply all updates as one batch to the accepted inserts.

    Updates reduce to one change per account (per column, the last update
    that sets it); the merged row is checked, and a row that would break a
    value rule keeps its old values and is flagged ``rejected``.
    """
    batch = insert_batch(changes, prefix)
    # Inserts that came without an id are left out of this table.
    with_ids = changes.filter((F.col("op") == "insert") & F.col("account_id").isNotNull()).select("change_seq")
    table = batch.filter("accepted").join(with_ids, "change_seq", "left_semi").drop("accepted", "violations")
    ups = changes.filter((F.col("op") == "update") & F.col("account_id").isNotNull())
    seq = F.col("change_seq")
    settable = ["name", "country", "state", "city", "details", "deleted"]
    aggs = [F.max("ts").alias("_updated_at")]
    aggs += [F.max_by(F.struct(F.col(c).alias("v")), F.when(_sets(c), seq)).alias(f"_set_{c}") for c in settable]
    merged = table.join(ups.groupBy("account_id").agg(*aggs), "account_id", "left")
    new = {c: F.when(F.col(f"_set_{c}").isNotNull(), F.col(f"_set_{c}.v")).otherwise(F.col(c)) for c in settable}
    new = {c: (V.cut_to_limit(v, LENGTH_RULES[c][1]) if c in LENGTH_RULES else v) for c, v in new.items()}
    ok = F.lit(True)
    for c, (lo, hi) in LENGTH_RULES.items():
        ok = ok & V.length_ok(new[c], lo, hi)
    has_updates = F.col("_updated_at").isNotNull()
    rejected = has_updates & ~ok
    out = [F.when(rejected | ~has_updates, F.col(c)).otherwise(new[c]).alias(c) for c in settable]
    return merged.select(
        "account_id", *out, "created_at",
        F.when(has_updates & ~rejected, F.col("_updated_at")).otherwise(F.col("updated_at")).alias("updated_at"),
        "schema_name", rejected.alias("rejected"),
    ).select("account_id", "name", "country", "state", "city", "details", "deleted", "created_at",
             "updated_at", "schema_name", "rejected")


def change_violations(changes: DataFrame, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """The value rules each insert or update row breaks. Inserts are checked
    in full (a NULL or empty schema name would be derived, so it passes);
    updates only in the columns they set."""
    rows = changes.filter(F.col("op").isin("insert", "update"))
    is_insert = F.col("op") == "insert"
    checks = {c: V.length_ok(F.col(c), lo, hi) for c, (lo, hi) in LENGTH_RULES.items()}
    derived = F.col("schema_name").isNull() | (F.col("schema_name") == "")
    checks["schema_name"] = F.when(is_insert & derived, F.lit(True)).otherwise(
        V.schema_name_ok(F.col("schema_name"), prefix))
    checks["details"] = V.json_ok(F.col("details"))
    scoped = {name: F.when(is_insert | _sets(name), ok).otherwise(F.lit(True)) for name, ok in checks.items()}
    found = V.violations(scoped)
    return rows.select("change_seq", "op", found.alias("violations"),
                       F.size(found).cast("int").alias("n_violations"))


def live_name_unique(changes: DataFrame, cutoff: str, prefix: str = SCHEMA_PREFIX) -> DataFrame:
    """Inserts from ``cutoff`` on, accepted only when the name is unused among
    the live rows of the table as of ``cutoff`` and among earlier accepted
    inserts of the batch."""
    cut = ts_literal(cutoff)
    before = replay(changes.filter(F.col("ts") < cut), prefix)
    live_names = live(before).select("name").distinct().withColumn("_live", F.lit(True))
    batch = changes.filter((F.col("op") == "insert") & (F.col("ts") >= cut) & F.col("name").isNotNull())
    batch = batch.select("change_seq", "name").join(live_names, "name", "left")
    free = batch.filter(F.col("_live").isNull())
    first = free.groupBy("name").agg(F.min("change_seq").alias("change_seq")).withColumn("accepted", F.lit(True))
    return batch.join(first, ["name", "change_seq"], "left").select(
        "change_seq", "name", F.coalesce(F.col("accepted"), F.lit(False)).alias("accepted"))


def details_fields(changes: DataFrame) -> DataFrame:
    """Typed fields of each change's JSON details; flags missing required ones."""
    rows = changes.filter(F.col("details").isNotNull()).select("change_seq", "details")
    fields = {"tier": ("$.tier", "string"), "seats": ("$.seats", "int"),
              "contact_email": ("$.contacts[0].email", "string")}
    out = extract_fields(rows, "details", fields, required=["tier", "seats"], keep=["change_seq", "details"])
    # The first contact counts only when contacts is an array.
    contacts_is_array = F.coalesce(
        F.schema_of_variant(J.field(J.parse(F.col("details")), "$.contacts")).startswith("ARRAY"), F.lit(False))
    return out.select("change_seq", "parsed", "tier", "seats",
                      F.when(contacts_is_array, F.col("contact_email")).alias("contact_email"), "missing")


def billing_contacts(changes: DataFrame, role: str = "billing") -> DataFrame:
    """One row per contact with the given role in each change's details."""
    rows = changes.filter(F.col("details").isNotNull()).select("change_seq", "details")
    return select_entries(rows, "details", "$.contacts", "role", role, "email", keep=["change_seq"])


def activity_rollup(changes: DataFrame) -> DataFrame:
    """Changes by country, op and day, with subtotals at every level."""
    level = 3 - (F.grouping("country") + F.grouping("op") + F.grouping("day"))
    return (
        changes.select("country", "op", utc_day(F.col("ts")).alias("day"))
        .rollup("country", "op", "day")
        .agg(F.count(F.lit(1)).alias("n_changes"), level.cast("int").alias("level"))
        .select("country", "op", "day", "level", "n_changes")
    )
