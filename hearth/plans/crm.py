"""CRM jobs over the ``crm_*`` tables under ``root``.

Views return DataFrames directly.  Jobs that apply change requests publish the
next versions of the tables they change, plus the rejected requests with their
reasons, to a versioned store, and return their report from it.  Where "now"
is not given, the time of the newest change request is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import crm as C
from hearth.operators import crm_changes as CH
from hearth.session import checkpoint_root, new_work_dir
from hearth.sources import tables as TB
from hearth.sources.store import TableStore
from hearth.sources.tables import read_table

STORE_NAMES = {"contacts": TB.CRM_CONTACTS, "neighborhoods": TB.CRM_NEIGHBORHOODS, "links": TB.CRM_LINKS,
               "timeline": TB.CRM_TIMELINE, "tasks": TB.CRM_TASKS}


def load_crm(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The five CRM tables and the request batch."""
    tables = {k: read_table(spark, root, v) for k, v in STORE_NAMES.items()}
    tables["requests"] = read_table(spark, root, TB.CRM_REQUESTS)
    return tables


def as_of(requests: DataFrame):
    """Time of the newest change request."""
    return requests.agg(F.max("requested_at").alias("t")).first()["t"]


def _store(spark: SparkSession, store_dir: str | None, purpose: str) -> TableStore:
    return TableStore(spark, store_dir or new_work_dir(spark, purpose))


# -- views ---------------------------------------------------------------------
def contact_phone_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return C.phone_cleanup(read_table(spark, root, TB.CRM_CONTACTS))


def contact_note_entries(spark: SparkSession, root: str) -> DataFrame:
    return C.note_entries(read_table(spark, root, TB.CRM_CONTACTS))


def contact_search(spark: SparkSession, root: str, search: str | None = None, sort: str = "updated_at",
                   order: str = "desc", limit: int = 25, offset: int = 0) -> DataFrame:
    return C.search_contacts(read_table(spark, root, TB.CRM_CONTACTS), search, sort, order, limit, offset)


def contact_neighborhood_list(spark: SparkSession, root: str) -> DataFrame:
    return C.contact_neighborhoods(read_table(spark, root, TB.CRM_LINKS), read_table(spark, root, TB.CRM_NEIGHBORHOODS))


def contact_timeline_view(spark: SparkSession, root: str) -> DataFrame:
    return C.contact_timeline(read_table(spark, root, TB.CRM_TIMELINE))


def contact_task_list(spark: SparkSession, root: str, status: str | None = None) -> DataFrame:
    return C.contact_tasks(read_table(spark, root, TB.CRM_TASKS), status)


def overdue_tasks(spark: SparkSession, root: str, now=None) -> DataFrame:
    now = now or as_of(read_table(spark, root, TB.CRM_REQUESTS))
    return C.overdue_tasks(read_table(spark, root, TB.CRM_TASKS), now)


def neighborhood_contact_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.neighborhood_counts(read_table(spark, root, TB.CRM_NEIGHBORHOODS), read_table(spark, root, TB.CRM_LINKS))


def crm_contact_profile(spark: SparkSession, root: str, now=None) -> DataFrame:
    t = load_crm(spark, root)
    now = now or as_of(t["requests"])
    return C.contact_profiles(t["contacts"], t["links"], t["neighborhoods"], t["tasks"], t["timeline"], now)


# -- request jobs --------------------------------------------------------------
def _requests(requests: DataFrame, now) -> DataFrame:
    """Change requests in the form that ``crm_changes`` works on, rows stamped with ``now``."""
    return requests.withColumn("event_id", F.lit(None).cast("long")).withColumn("at", F.lit(now).cast("timestamp"))


def _checked(requests: DataFrame, t: dict[str, DataFrame], last_ids: dict[str, int] | None) -> DataFrame:
    # every applier reads the outcome of validation: compute it once, into the checkpoint folder
    return CH.check_requests(requests, t, last_ids).checkpoint(eager=True)


def _of(requests: DataFrame, target, op) -> DataFrame:
    targets = [target] if isinstance(target, str) else list(target)
    return requests.filter(F.col("target").isin(targets) & (F.col("op") == op))


def _rejects(checked: DataFrame) -> DataFrame:
    return checked.filter(~F.col("accepted")).select("seq", "target", "op", "contact_id", "task_id",
                                                     "neighborhood_id", "reason")


def apply_batch(t: dict[str, DataFrame], requests: DataFrame, now, last_ids: dict[str, int] | None = None,
                ) -> tuple[dict[str, DataFrame], DataFrame, dict[str, int]]:
    """Next CRM tables after a batch of requests, every request's outcome, and the last id given per table.

    New rows are numbered after ``last_ids``, by default the largest ids of the tables; hand over
    what the batch before returned, so that an id is never given again after its row was deleted.
    """
    last_ids = last_ids or CH.largest_ids(t)
    checked = _checked(_requests(requests, now), t, last_ids)
    tables, given = _applied(t, checked)
    return tables, checked, last_ids | given


def _applied(t: dict[str, DataFrame], checked: DataFrame) -> tuple[dict[str, DataFrame], dict[str, int]]:
    accepted = checked.filter("accepted")
    new_id = F.coalesce(*[F.when(F.col("target") == target, F.col(c)) for target, c in CH.ID_COLUMNS.items()])
    # one row per kind of request, a handful
    kinds = accepted.groupBy("target", "op").agg(F.max(new_id).alias("id")).collect()
    tables = CH.apply_requests(t, accepted, {(r["target"], r["op"]) for r in kinds})
    return {k: tables[k] for k in STORE_NAMES}, {r["target"]: r["id"] for r in kinds if r["op"] == "insert"}


def _kind_job(spark: SparkSession, root: str, targets, op: str, now, store_dir: str | None,
              purpose: str) -> tuple[TableStore, DataFrame]:
    """Apply the requests of one operation and publish the next tables with the rejects."""
    t = load_crm(spark, root)
    now = now or as_of(t["requests"])
    tables, checked, _ = apply_batch(t, _of(t["requests"], targets, op), now)
    store = _store(spark, store_dir, purpose)
    names = ["links" if target == CH.LINKS else target for target in targets]
    store.publish({STORE_NAMES[k]: tables[k] for k in names} | {"rejected_requests": _rejects(checked)}, {"job": purpose})
    return store, checked


def _touched(store: TableStore, checked: DataFrame, target: str) -> DataFrame:
    """Rows of a published table that an accepted request names."""
    ids = checked.filter(F.col("accepted") & (F.col("target") == target)).select(F.col(CH.ID_COLUMNS[target]).alias("id")).distinct()
    return store.read(STORE_NAMES[target]).join(ids, "id", "left_semi")


def contact_insert(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Create contacts from insert requests and append them to the contacts table."""
    t = load_crm(spark, root)
    requests = _requests(_of(t["requests"], "contacts", "insert"), now or as_of(t["requests"]))
    new = CH.new_contacts(CH.number_inserts(requests, CH.largest_ids(t)), t["contacts"].schema)
    store = _store(spark, store_dir, "contacts")
    store.publish({TB.CRM_CONTACTS: t["contacts"].unionByName(new.drop("seq")), "new_contacts": new},
                  {"job": "contact_insert"})
    return store.read("new_contacts").select(
        "seq", F.col("id").alias("new_id"), "first_name", "last_name", "full_name", "primary_personal_email",
        "mailing_city", "health_score", "created_at", "updated_at")


def contact_patch(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Apply contact patches in seq order; patches without a known field and unknown contacts are rejected."""
    store, checked = _kind_job(spark, root, ["contacts"], "patch", now, store_dir, "patch")
    return _touched(store, checked, "contacts").select(
        "id", "first_name", "last_name", "full_name", "primary_personal_email", "primary_personal_phone", "mailing_city",
        "stage", "updated_at")


def contact_note_append(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Append stamped notes in request order; empty notes and unknown contacts are rejected."""
    store, checked = _kind_job(spark, root, ["contacts"], "append_note", now, store_dir, "notes")
    return _touched(store, checked, "contacts").select("id", "notes", "updated_at")


def crm_row_append(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Append neighborhoods, timeline events and tasks from insert requests."""
    t = load_crm(spark, root)
    targets = ("neighborhoods", "timeline", "tasks")
    requests = _requests(_of(t["requests"], targets, "insert"), now or as_of(t["requests"]))
    rows = CH.new_rows(CH.number_inserts(requests, CH.largest_ids(t)))
    store = _store(spark, store_dir, "append")
    store.publish({STORE_NAMES[k]: CH.with_new_rows(t[k], rows, k) for k in targets} | {"appended_rows": rows}, {"job": "row_append"})
    return store.read("appended_rows").select("seq", "target", "new_id", "contact_id", "label", "body", "due_at",
                                              "status", "event_type", "created_at")


def crm_row_patch(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Apply allowed-field patches to neighborhoods and tasks, timestamps untouched."""
    store, checked = _kind_job(spark, root, ["neighborhoods", "tasks"], "patch", None, store_dir, "rowpatch")
    none = F.lit(None).cast("string")
    t_out = _touched(store, checked, "tasks").select(
        F.lit("tasks").alias("target"), "id", F.col("title").alias("label"), none.alias("share_link"),
        "notes", "due_at", "priority", "status")
    n_out = _touched(store, checked, "neighborhoods").select(
        F.lit("neighborhoods").alias("target"), "id", F.col("name").alias("label"), "share_link",
        none.alias("notes"), F.lit(None).cast("timestamp").alias("due_at"), none.alias("priority"), none.alias("status"))
    return t_out.unionByName(n_out)


def crm_row_delete(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Hard-delete rows named by delete requests, in seq order, without cascading."""
    store, checked = _kind_job(spark, root, ["contacts", "tasks", "neighborhoods", CH.LINKS], "delete", None, store_dir, "delete")
    return checked.select("seq", "target", F.col("accepted").cast("long").alias("removed"))


def neighborhood_assignment(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Apply assignment requests: upsert links, one primary per contact."""
    store, checked = _kind_job(spark, root, [CH.LINKS], "assign", now, store_dir, "assign")
    contacts = checked.filter("accepted").select("contact_id").distinct()
    return (store.read(TB.CRM_LINKS).join(contacts, "contact_id", "left_semi")
            .select("contact_id", "neighborhood_id", "is_primary", "created_at"))


def outcome_counts(checked: DataFrame) -> DataFrame:
    """Accepted and rejected requests per (target, op)."""
    return checked.groupBy("target", "op").agg(F.count_if("accepted").alias("accepted"),
                                               F.count_if(~F.col("accepted")).alias("rejected"))


def _refuse_repeats(requests: DataFrame) -> None:
    repeated = requests.groupBy("seq").count().filter(F.col("count") > 1).limit(1).collect()
    if repeated:
        raise ValueError(f"request seq {repeated[0]['seq']} repeats; refusing the batch")


def crm_request_batch(spark: SparkSession, root: str, now=None, store_dir: str | None = None) -> DataFrame:
    """Apply every change request to all CRM tables in seq order and publish them together."""
    t = load_crm(spark, root)
    requests = t["requests"]
    _refuse_repeats(requests)
    now = now or as_of(requests)
    tables, checked, _ = apply_batch(t, requests, now)
    store = _store(spark, store_dir, "crm")
    store.publish({STORE_NAMES[k]: v for k, v in tables.items()}
                  | {"rejected_requests": _rejects(checked), "request_outcomes": checked.select(
                      "seq", "target", "op", "accepted", "reason")}, {"job": "crm_batch"})
    return outcome_counts(store.read("request_outcomes"))


def current_crm(spark: SparkSession, root: str, store: TableStore) -> dict[str, DataFrame]:
    """Newest published CRM tables, or the tables under ``root`` before the first publish."""
    return {key: store.read(name) if store.has(name) else read_table(spark, root, name) for key, name in STORE_NAMES.items()}


JOURNAL = "crm_journal"


def replay_journal(spark: SparkSession, root: str, store: TableStore, until: int | None = None) -> None:
    """Apply the journal's entries up to ``until`` that the store does not have yet, and publish all tables together.

    The journal records the ids that inserted rows were given and the time of every
    call, so a replay in several pieces ends with the same tables as one in a single piece.
    """
    done = store.progress(JOURNAL).get("seq")
    entries = read_table(spark, root, TB.CRM_JOURNAL)
    if done is not None:
        entries = entries.filter(F.col("seq") > done)
    if until is not None:
        entries = entries.filter(F.col("seq") <= until)
    last = entries.agg(F.max("seq")).first()[0]
    if last is None:
        return
    _refuse_repeats(entries)
    t = current_crm(spark, root, store)
    checked = _checked(entries.withColumn("requested_at", F.col("answered_at")).withColumn("at", F.col("answered_at")), t, None)
    tables, _ = _applied(t, checked)
    store.publish({STORE_NAMES[k]: v for k, v in tables.items()}, {"job": JOURNAL},
                  append={"journal_outcomes": checked.select("seq", "target", "op", *CH.ID_COLUMNS.values(), "accepted", "reason")},
                  progress={JOURNAL: {"seq": last}})


def crm_journal_replay(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Rebuild the CRM after a loss: replay the journal on the saved tables and report every record it changed."""
    store = _store(spark, store_dir, "journal")
    replay_journal(spark, root, store)
    if not store.has("journal_outcomes"):
        return CH.changed_records(read_table(spark, root, TB.CRM_JOURNAL).limit(0), current_crm(spark, root, store))
    return CH.changed_records(store.read("journal_outcomes").filter("accepted"), current_crm(spark, root, store))


def crm_record_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Contacts and neighborhoods that the change requests name, with the ids that do not exist."""
    t = load_crm(spark, root)
    return C.record_lookup(t["requests"], t["contacts"], t["neighborhoods"])


def crm_task_patch_aliases(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Apply the journal's task patches by their public field names and report the patched tasks."""
    checkpoint_root(spark)
    tasks = read_table(spark, root, TB.CRM_TASKS)
    checked = C.journal_task_patches(read_table(spark, root, TB.CRM_JOURNAL), tasks).checkpoint()
    accepted = checked.filter(F.col("reason").isNull())
    patched = CH.patch_table(tasks, accepted, "task_id", CH.TASK_PATCH)
    store = _store(spark, store_dir, "taskpatch")
    store.publish({TB.CRM_TASKS: patched, "rejected_requests": checked.filter(F.col("reason").isNotNull())},
                  {"job": "task_patches"})
    ignored = accepted.groupBy(F.col("task_id").alias("id")).agg(F.sum("ignored").alias("ignored"))
    return store.read(TB.CRM_TASKS).join(ignored, "id").select(
        "id", "title", "notes", "due_at", "priority", "status", "ignored")


def contact_merge(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Merge contacts that share an email or phone, with their tasks, events and neighborhoods, in one commit."""
    checkpoint_root(spark)
    tables, report = C.merge_contacts({k: read_table(spark, root, v) for k, v in STORE_NAMES.items()})
    store = _store(spark, store_dir, "merge")
    store.publish({STORE_NAMES[k]: v for k, v in tables.items()} | {"merged_contacts": report}, {"job": "contact_merge"})
    return store.read("merged_contacts")
