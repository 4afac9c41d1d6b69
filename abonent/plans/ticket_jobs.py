"""Support-ticket jobs: unattended counts, the morning digest, automatic transitions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abonent.functions.timebands import ts_lit
from abonent.operators import maintenance, tickets
from abonent.plans.defaults import AS_OF, ZONE
from abonent.plans.outputs import write_snapshot
from abonent.session import ensure_checkpoint_dir, prepare
from abonent.sources.schemas import SCHEMAS
from abonent.sources.tables import Tables, path_exists


def new_ticket_alert(
    spark: SparkSession, tables_dir: str, as_of=AS_OF, window: timedelta = timedelta(minutes=60)
) -> DataFrame:
    """Count of fresh unassigned tickets; no row when zero."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.new_ticket_count(t.tickets_tickets, as_of, window)


def ageing_ticket_alert(
    spark: SparkSession, tables_dir: str, as_of=AS_OF,
    horizon: timedelta = timedelta(days=30), min_age: timedelta = timedelta(days=2),
) -> DataFrame:
    """Count of unassigned tickets between two and thirty days old; no row when zero."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.ageing_ticket_count(t.tickets_tickets, as_of, horizon, min_age)


def overnight_digest(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """The morning digest of new (840 minutes) and ageing tickets."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.overnight_digest(t.tickets_tickets, as_of)


def ticket_start(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3, staff: int = 1) -> DataFrame:
    """Change set moving recent open unassigned tickets to in work."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.start_open_tickets(t.tickets_tickets, as_of, days, staff)


def ticket_close(spark: SparkSession, tables_dir: str, as_of=AS_OF, days: int = 3, staff: int = 1) -> DataFrame:
    """Change set moving recently performed tickets to closed."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.close_performed_tickets(t.tickets_tickets, as_of, days, staff)


def ticket_responses(spark: SparkSession, tables_dir: str, as_of=AS_OF, zone: str = ZONE) -> DataFrame:
    """Per local week, how many tickets staff answered and how long subscribers waited."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.response_times(t.tickets_tickets, t.tickets_messages, as_of, zone)


def unanswered_tickets(spark: SparkSession, tables_dir: str, as_of=AS_OF) -> DataFrame:
    """Unfinished tickets where the subscriber wrote last, and since when they wait."""
    t = Tables(prepare(spark), tables_dir)
    return tickets.unanswered_tickets(t.tickets_tickets, t.tickets_messages, as_of)


def current_tickets(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """The landed tickets with the transitions written under ``out_dir`` that have not landed yet.

    A transition holds while the landed ticket still has the status it was
    changed from and was not performed anew since.
    """
    landed = Tables(spark, tables_dir).tickets_tickets
    path = f"{out_dir}/tickets_changes"
    if not path_exists(spark, path):
        return landed
    changes = spark.read.parquet(path)
    newest = F.max(F.struct("changed_at", "new_status", *tickets.CHANGED)).alias("_c")
    made = changes.groupBy("ticketid", F.col("old_status").alias("statustypeid")).agg(newest)
    anew = F.coalesce(F.col("performingdate") > F.col("_c.changed_at"), F.lit(False))
    joined = landed.join(made, ["ticketid", "statustypeid"], "left").withColumn("_c", F.when(~anew, F.col("_c")))
    taken = {c: F.coalesce(F.col(f"_c.{c}"), F.col(c)) for c in tickets.CHANGED}
    taken["statustypeid"] = F.coalesce(F.col("_c.new_status"), F.col("statustypeid"))
    return joined.select(*[taken.get(c, F.col(c)).alias(c) for c in landed.columns])


def run_ticket_transition(
    spark: SparkSession, tables_dir: str, out_dir: str, which: str = "start", as_of=AS_OF,
    days: int = 3, staff: int = 1, part_ids: int | None = None,
) -> DataFrame:
    """Append one log row and one note per change, then write the next tickets snapshot.

    Tickets are selected from the landed table as it is now, together with
    the changes of earlier runs. The change set is checkpointed once and every
    output derives from it. Logs and notes are appended only where not yet
    written for this change, the changes after them, and the snapshot is a new
    version folder, so a run that dies part-way is simply run again. With
    ``part_ids`` only changed parts of the snapshot are written (see ``write_snapshot``).
    """
    ensure_checkpoint_dir(prepare(spark))
    base = current_tickets(spark, tables_dir, out_dir)
    if which == "start":
        changes = tickets.start_open_tickets(base, as_of, days, staff)
        old, staff_col, cols = tickets.OPEN, "inwork_by_stuffid", ["inworkdate", "inwork_by_stuffid"]
    else:
        changes = tickets.close_performed_tickets(base, as_of, days, staff)
        old, staff_col, cols = tickets.PERFORMED, "closed_by_stuffid", ["closingdate", "closed_by_stuffid"]
    changes = changes.checkpoint(eager=True)
    logs, notes = tickets.ticket_audit(changes, as_of, staff_col)
    for name, rows, key in (
        ("tickets_logs", logs, ["ticketid", "logdate", "record"]),
        ("tickets_notes", notes.withColumn("changed_at", ts_lit(as_of)), ["ticketid", "changed_at", "note"]),
    ):
        path = f"{out_dir}/{name}"
        if path_exists(spark, path):
            rows = maintenance.new_rows(spark.read.parquet(path), rows, key)
        rows.write.mode("append").parquet(path)
    nxt = tickets.apply_ticket_changes(base, changes, cols)
    write_snapshot(spark, out_dir, "tickets_tickets", nxt, "ticketid", part_ids)
    types = {f.name: f.dataType for f in SCHEMAS["tickets_tickets"].fields}
    changes.select(
        "ticketid", ts_lit(as_of).alias("changed_at"), F.lit(old).alias("old_status"), "new_status",
        *[F.col(c) if c in cols else F.lit(None).cast(types[c]).alias(c) for c in tickets.CHANGED],
    ).write.mode("append").parquet(f"{out_dir}/tickets_changes")
    return changes
