"""A CRM request batch and a journal equal applying their calls one at a time, on a small made-up CRM."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.plans.crm import STORE_NAMES, apply_batch, crm_journal_replay, current_crm, outcome_counts, replay_journal
from hearth.session import new_work_dir
from hearth.sources.store import TableStore

NOW = dt.datetime(2026, 3, 20, 12, 0, 0)
T0 = dt.datetime(2025, 1, 1)

CONTACTS = ("id bigint, first_name string, last_name string, full_name string, primary_personal_email string, "
            "primary_personal_phone string, mailing_address_line_1 string, mailing_address_line_2 string, "
            "mailing_city string, mailing_state string, mailing_zip_code string, health_score int, custom_tags string, "
            "owner_user_id bigint, assignee_user_id bigint, notes string, lead_source string, birthday date, "
            "company_name string, stage string, last_contacted_at timestamp, created_at timestamp, updated_at timestamp")
REQUESTS = ("seq bigint, target string, op string, contact_id bigint, task_id bigint, neighborhood_id bigint, "
            "changes map<string,string>, requested_at timestamp")


def crm(spark):
    # Made-up CRM rows for the test.
    def contact(i, first, last, notes=None):
        return (i, first, last, f"{first} {last}", f"p{i}@example.test", "978-555-0100", None, None, "Acton", "MA",
                "01720", 5, None, None, None, notes, None, None, None, "lead", None, T0, T0)

    contacts = spark.createDataFrame([contact(1, "Al", "Ames", "old note"), contact(2, "Bo", "Best"),
                                      contact(3, "Cy", "Cole"), contact(4, "Di", "Dunn")], CONTACTS)
    neighborhoods = spark.createDataFrame(
        [(1, "Center", None, None, T0), (2, "Hill", None, None, T0), (3, "Shore", None, None, T0),
         (4, "Park", None, None, T0)],
        "id bigint, name string, geojson string, share_link string, created_at timestamp")
    links = spark.createDataFrame([(1, 1, False, T0), (2, 1, True, T0), (2, 2, False, T0)],
                                  "contact_id bigint, neighborhood_id bigint, is_primary boolean, created_at timestamp")
    timeline = spark.createDataFrame([(1, 1, "call", "t", "d", "{}", T0)],
                                     "id bigint, contact_id bigint, event_type string, title string, "
                                     "description string, metadata string, created_at timestamp")
    tasks = spark.createDataFrame([(1, 1, "Call", T0, None, "low", "pending", T0), (2, 2, "Mail", None, None, None, "open", T0),
                                   (5, 4, "Text", None, None, None, None, T0)],
                                  "id bigint, contact_id bigint, title string, due_at timestamp, notes string, "
                                  "priority string, status string, created_at timestamp")
    return {"contacts": contacts, "neighborhoods": neighborhoods, "links": links, "timeline": timeline, "tasks": tasks}


def requests(spark):
    def at(minute):
        return dt.datetime(2026, 3, 14, 9, minute, 0)

    rows = [
        (1, "contacts", "patch", 1, None, None, {"first_name": "Ann"}),
        (2, "contacts", "patch", 1, None, None, {"last_name": None}),
        (3, "contacts", "append_note", 1, None, None, {"content": "called"}),
        (4, "contacts", "patch", 1, None, None, {"notes": "reset"}),
        (5, "contacts", "append_note", 1, None, None, {"content": "after reset"}),
        (6, "contacts", "append_note", 2, None, None, {"content": "   "}),
        (7, "contacts", "patch", 2, None, None, {}),
        (8, "contacts", "patch", 2, None, None, {"mailing_address_city": "Lowell", "stage": "hot"}),
        (9, "contacts", "delete", 3, None, None, {}),
        (10, "contacts", "patch", 3, None, None, {"first_name": "Zed"}),
        (11, "contacts", "insert", None, None, None, {"first_name": "New", "last_name": "Person"}),
        (12, "contact_neighborhoods", "assign", 1, None, 1, {"is_primary": "true"}),
        (13, "contact_neighborhoods", "assign", 1, None, 2, {"is_primary": "true"}),
        (14, "contact_neighborhoods", "assign", 1, None, 1, {"is_primary": "false"}),
        (15, "contact_neighborhoods", "delete", 2, None, 1, {}),
        (16, "contact_neighborhoods", "delete", 2, None, 1, {}),
        (17, "contact_neighborhoods", "assign", 2, None, 1, {"is_primary": "false"}),
        (18, "tasks", "patch", None, 1, None, {"status": "completed", "due_date": "2026-04-01T10:00:00", "contact_id": "9"}),
        (19, "tasks", "delete", None, 2, None, {}),
        (20, "tasks", "patch", None, 2, None, {"title": "x"}),
        (21, "tasks", "insert", 1, None, None, {"title": "Visit", "due_date": "2026-04-02T08:00:00", "description": "d"}),
        (22, "timeline", "insert", 1, None, None, {"type": "call", "title": "Logged", "body": "vm"}),
        (23, "timeline", "insert", 99, None, None, {"type": "call", "title": "Nobody"}),
        (24, "neighborhoods", "patch", None, None, 2, {"name": "North", "bogus": "x"}),
        (25, "neighborhoods", "delete", None, None, 3, {}),
        (26, "neighborhoods", "patch", None, None, 3, {"name": "y"}),
        (27, "neighborhoods", "insert", None, None, None, {"name": "East", "share_link": "link"}),
        (28, "contacts", "patch", 1, None, None, {"first_name": None, "last_name": "Baker"}),
        (29, "contacts", "patch", 4, None, None, {"mailing_zip": "01760"}),
        # calls on rows that the batch inserts: contact 5, neighborhood 5 and task 6
        (30, "contacts", "patch", 5, None, None, {"last_name": "Known", "stage": None}),
        (31, "contacts", "append_note", 5, None, None, {"content": "welcome"}),
        (32, "contact_neighborhoods", "assign", 5, None, 5, {"is_primary": "true"}),
        (33, "tasks", "insert", 5, None, None, {"title": "First call"}),
        (34, "tasks", "patch", None, 7, None, {"status": "done", "description": "left word"}),
        (35, "tasks", "delete", None, 6, None, {}),
        (36, "tasks", "patch", None, 6, None, {"title": "too late"}),
        (37, "contacts", "insert", None, None, None, {"first_name": "Short", "last_name": "Lived"}),
        (38, "contacts", "delete", 6, None, None, {}),
        (39, "tasks", "insert", 6, None, None, {"title": "Nobody's"}),
        (40, "contacts", "insert", None, None, None, {"first_name": "Next"}),
        (41, "contacts", "patch", 8, None, None, {"first_name": "Not yet there"}),
        (42, "tasks", "insert", 7, None, None, {"title": "Ids go on"}),
    ]
    return spark.createDataFrame([(*r, at(r[0])) for r in rows], REQUESTS)


def one_at_a_time(tables, calls, recorded=False):
    """Plain version: apply each call to lists of dicts; returns the tables and the accepted seqs."""
    keys = {"contacts": "contact_id", "tasks": "task_id", "neighborhoods": "neighborhood_id", "timeline": "event_id"}
    rows = {k: {r["id"]: r.asDict() for r in v.collect()} for k, v in tables.items() if k != "links"}
    links = {(r["contact_id"], r["neighborhood_id"]): r.asDict() for r in tables["links"].collect()}
    last = {k: max(v, default=0) for k, v in rows.items()}
    renamed = {"mailing_address_city": "mailing_city", "description": "notes", "due_date": "due_at"}
    accepted = set()

    def time(text):
        return dt.datetime.fromisoformat(text) if text else None

    for call in sorted(calls, key=lambda r: r["seq"]):
        target, op, changes, contact = call["target"], call["op"], call["changes"], call["contact_id"]
        at, stamp = (call["answered_at"],) * 2 if recorded else (NOW, call["requested_at"])
        if target == "contact_neighborhoods":
            pair = (contact, call["neighborhood_id"])
            if op == "delete":
                ok = links.pop(pair, None) is not None
            elif ok := contact in rows["contacts"] and pair[1] in rows["neighborhoods"]:
                primary = changes.get("is_primary") == "true"
                for (c, _), link in links.items():
                    link["is_primary"] = link["is_primary"] and not (primary and c == contact)
                created = links.get(pair, {"created_at": at})["created_at"]
                links[pair] = {"contact_id": contact, "neighborhood_id": pair[1], "is_primary": primary, "created_at": created}
        elif op == "insert":
            ok = target in ("contacts", "neighborhoods") or contact in rows["contacts"]
            new = call[keys[target]] if recorded else last[target] + 1
            if ok := ok and new is not None and new not in rows[target]:
                last[target] = new
                row = dict.fromkeys(tables[target].columns) | {"id": new, "created_at": at}
                if target == "contacts":
                    row |= changes | {"updated_at": at, "full_name": " ".join(filter(None, (changes.get("first_name"), changes.get("last_name"))))}
                elif target == "neighborhoods":
                    row |= changes
                elif target == "tasks":
                    row |= {"contact_id": contact, "title": changes.get("title"), "notes": changes.get("description"),
                            "due_at": time(changes.get("due_date")), "status": changes.get("status", "pending")}
                else:
                    row |= {"contact_id": contact, "title": changes.get("title"), "event_type": changes.get("type"), "description": changes.get("body")}
                rows[target][new] = row
        else:
            own = call[keys[target]]
            row = rows[target].get(own)
            if ok := row is not None:
                if op == "delete":
                    del rows[target][own]
                elif op == "append_note":
                    if ok := bool(changes["content"].strip()):
                        entry = f"[{stamp:%Y-%m-%d %H:%M:%S}] {changes['content']}"
                        row |= {"notes": f"{row['notes']}\n\n{entry}" if row["notes"] else entry, "updated_at": at}
                else:
                    fixed = {"id", "contact_id", "created_at", "updated_at"} | ({"notes", "due_at"} if target == "tasks" else set())
                    known = {renamed.get(k, k): v for k, v in changes.items() if k not in fixed and renamed.get(k, k) in row}
                    if ok := bool(known):
                        names = [known.get(f) or row.get(f) for f in ("first_name", "last_name")]
                        row |= {k: time(v) if k == "due_at" else v for k, v in known.items()}
                        if target == "contacts":
                            row["updated_at"] = at
                            if known.get("first_name") or known.get("last_name"):
                                row["full_name"] = " ".join(filter(None, names))
        if ok:
            accepted.add(call["seq"])
    out = {k: {tuple(r[c] for c in tables[k].columns) for r in v.values()} for k, v in rows.items()}
    return out | {"links": {tuple(r[c] for c in tables["links"].columns) for r in links.values()}}, accepted


def as_sets(tables):
    found = {k: [tuple(r) for r in v.collect()] for k, v in tables.items()}
    assert all(len(v) == len(set(v)) for v in found.values())
    return {k: set(v) for k, v in found.items()}


@pytest.fixture(scope="module")
def outcomes(spark):
    tables, checked, last_ids = apply_batch(crm(spark), requests(spark), NOW)
    return {k: v.checkpoint() for k, v in tables.items()}, checked, last_ids


def test_batch_equals_one_at_a_time(spark, outcomes):
    tables, checked, last_ids = outcomes
    expected, accepted = one_at_a_time(crm(spark), requests(spark).collect())
    assert as_sets(tables) == expected
    assert {r["seq"] for r in checked.filter("accepted").collect()} == accepted
    assert last_ids == {"contacts": 7, "neighborhoods": 5, "tasks": 8, "timeline": 2}


@pytest.mark.parametrize("cut", [32, 38])
def test_two_batches_equal_one(spark, outcomes, cut):
    reqs = requests(spark)
    first, _, last_ids = apply_batch(crm(spark), reqs.filter(F.col("seq") <= cut), NOW)
    second, _, last_ids = apply_batch({k: v.checkpoint() for k, v in first.items()}, reqs.filter(F.col("seq") > cut), NOW, last_ids)
    assert as_sets(second) == as_sets(outcomes[0]) and last_ids == outcomes[2]


def test_rejections(outcomes):
    _, checked, _ = outcomes
    rejected = {r["seq"]: r["reason"] for r in checked.filter(~F.col("accepted")).collect()}
    assert rejected == {6: "empty_content", 7: "no_allowed_field", 10: "unknown_contact", 16: "link_not_found",
                        20: "unknown_task", 23: "unknown_contact", 26: "unknown_neighborhood", 29: "no_allowed_field",
                        36: "unknown_task", 39: "unknown_contact", 41: "unknown_contact"}


JOURNAL = ("seq bigint, target string, op string, contact_id bigint, task_id bigint, neighborhood_id bigint, event_id bigint, "
           "changes map<string,string>, answered_at timestamp")


def journal(spark):
    """Made-up answered calls: ids come back after a delete, and some inserts were logged twice or failed."""
    rows = [
        (1, "contacts", "insert", 50, None, None, None, {"first_name": "Eve"}),
        (2, "contacts", "insert", 50, None, None, None, {"first_name": "Logged again"}),
        (3, "contacts", "append_note", 50, None, None, None, {"content": "from her first life"}),
        (4, "tasks", "insert", 50, 70, None, None, {"title": "Call Eve"}),
        (5, "contact_neighborhoods", "assign", 50, None, 1, None, {"is_primary": "true"}),
        (6, "contacts", "delete", 50, None, None, None, {}),
        (7, "tasks", "insert", 50, 71, None, None, {"title": "For nobody"}),
        (8, "contacts", "patch", 50, None, None, None, {"first_name": "Gone"}),
        (9, "contacts", "insert", 50, None, None, None, {"first_name": "Fay", "last_name": "Ford"}),
        (10, "contacts", "patch", 50, None, None, None, {"first_name": None, "last_name": "Frost"}),
        (11, "timeline", "insert", 50, None, None, 1, {"title": "id in use"}),
        (12, "timeline", "insert", 50, None, None, 9, {"title": "Met", "type": "visit", "body": "b"}),
        (13, "contacts", "insert", None, None, None, None, {"first_name": "Failed call"}),
        (14, "contacts", "delete", 1, None, None, None, {}),
        (15, "contacts", "insert", 1, None, None, None, {"first_name": "Al again"}),
        (16, "tasks", "patch", None, 70, None, None, {"notes": "ignored", "description": "kept"}),
        (17, "contact_neighborhoods", "delete", 50, None, 1, None, {}),
        (18, "contact_neighborhoods", "assign", 50, None, 1, None, {"is_primary": "false"}),
        (19, "neighborhoods", "delete", None, None, 4, None, {}),
        (20, "contacts", "append_note", 50, None, None, None, {"content": "from her second life"}),
    ]
    return spark.createDataFrame([(*r, dt.datetime(2026, 4, 1, 8, r[0])) for r in rows], JOURNAL)


@pytest.mark.parametrize("cuts", [[None], [4, 9, None]])
def test_journal_equals_one_at_a_time(spark, cuts):
    tables = crm(spark)
    root = new_work_dir(spark, "journal")
    TableStore(spark, root).publish({STORE_NAMES[k]: v for k, v in tables.items()} | {"crm_journal": journal(spark)})
    store = TableStore(spark, new_work_dir(spark, "replay"))
    for cut in cuts:
        replay_journal(spark, root, store, cut)
    expected, accepted = one_at_a_time(tables, journal(spark).collect(), recorded=True)
    assert as_sets(current_crm(spark, root, store)) == expected
    assert {r["seq"] for r in store.read("journal_outcomes").filter("accepted").collect()} == accepted
    assert accepted == set(range(1, 21)) - {2, 7, 8, 11, 13}
    report = {(r["target"], r["id"]): tuple(r)[2:] for r in crm_journal_replay(spark, root, store.root).collect()}
    assert store.version() == len(cuts)
    assert report == {("contacts", 50): (True, "Fay Frost", 6, 20), ("contacts", 1): (True, "Al again", 2, 15),
                      ("tasks", 70): (True, "Call Eve", 2, 16), ("neighborhoods", 4): (False, None, 1, 19)}


def test_final_contact_state(outcomes):
    tables = outcomes[0]
    c = {r["id"]: r for r in tables["contacts"].collect()}
    assert 3 not in c and 6 not in c and c[5]["full_name"] == "New Known" and c[7]["full_name"] == "Next"
    assert c[1]["first_name"] is None and c[1]["last_name"] == "Baker" and c[1]["full_name"] == "Ann Baker"
    assert c[1]["notes"] == "reset\n\n[2026-03-14 09:05:00] after reset"
    assert c[2]["mailing_city"] == "Lowell" and c[2]["stage"] == "hot" and c[2]["updated_at"] == NOW
    assert c[4]["updated_at"] == T0


def test_links_and_rows(outcomes):
    tables = outcomes[0]
    links = {(r["contact_id"], r["neighborhood_id"]): (r["is_primary"], r["created_at"]) for r in tables["links"].collect()}
    assert links == {(1, 1): (False, T0), (1, 2): (True, NOW), (2, 1): (False, NOW), (2, 2): (False, T0),
                     (5, 5): (True, NOW)}
    tasks = {r["id"]: r for r in tables["tasks"].collect()}
    assert set(tasks) == {1, 5, 7, 8} and tasks[1]["status"] == "completed" and tasks[1]["contact_id"] == 1
    assert tasks[7]["status"] == "done" and tasks[7]["notes"] == "left word" and tasks[8]["status"] == "pending"
    names = {r["id"]: r["name"] for r in tables["neighborhoods"].collect()}
    assert names == {1: "Center", 2: "North", 4: "Park", 5: "East"}
    assert {r["title"] for r in tables["timeline"].collect()} == {"t", "Logged"}


def test_counts_per_target_and_op(outcomes):
    _, checked, _ = outcomes
    counts = {(r["target"], r["op"]): (r["accepted"], r["rejected"]) for r in outcome_counts(checked).collect()}
    assert counts[("contacts", "patch")] == (6, 4)
    assert counts[("contact_neighborhoods", "delete")] == (1, 1)
