"""The run ledger: an append-only log of which runs are visible and what each one wrote.

A load *opens* its run before writing any rows and *finishes* it after the last write. Readers skip
open and *withdrawn* runs, so a run becomes visible in all tables atomically and data files never
need rewriting. Runs with no ledger entry are visible by default. In a compacted copy of a store,
withdrawn runs are *purged*: their rows were not copied, so they cannot be reinstated.
"""

import json
from collections.abc import Iterable
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from formleaf.operators.skew import collect_config_rows
from formleaf.schemas import LEDGER_SCHEMAS, RUN_EVENTS

if TYPE_CHECKING:
    from formleaf.sources.stores import CoreStore

OPENED = "opened"
FINISHED = "finished"
ADOPTED = "adopted"
WITHDRAWN = "withdrawn"
REINSTATED = "reinstated"
PURGED = "purged"
OPEN = "open"

# Hidden run ids are inlined in query plans and broadcast by views, so their count must be bounded.
MAX_HIDDEN_RUNS = 100_000

_IS_DECISION_EVENT = f"event IN ('{WITHDRAWN}', '{REINSTATED}', '{PURGED}')"
_EVENT_ORDER_KEY = f"struct(turn, event = '{FINISHED}', noted_at)"

# One row per run. `turn` is a sequence number: 0 for load events, increasing from 1 for later ones.
RUNS_SQL = f"""
    SELECT run_id,
           CASE WHEN max_by(event, turn) FILTER (WHERE {_IS_DECISION_EVENT}) != '{REINSTATED}'
                THEN '{WITHDRAWN}'
                WHEN bool_or(event = '{OPENED}') AND NOT bool_or(event = '{FINISHED}')
                THEN '{OPEN}'
                ELSE '{FINISHED}' END AS state,
           min(noted_at) FILTER (WHERE event = '{OPENED}') AS opened_at,
           min(noted_at) FILTER (WHERE event = '{FINISHED}') AS finished_at,
           max(noted_at) FILTER (WHERE event = '{ADOPTED}') AS adopted_at,
           max(turn) FILTER (WHERE {_IS_DECISION_EVENT}) AS decision,
           max_by(reason, turn) FILTER (WHERE {_IS_DECISION_EVENT}) AS reason,
           max_by(sources_read, {_EVENT_ORDER_KEY}) FILTER (WHERE turn = 0) AS sources_read,
           sort_array(max_by(manifest, {_EVENT_ORDER_KEY}) FILTER (WHERE NOT {_IS_DECISION_EVENT})) AS manifest
    FROM {{events}}
    GROUP BY run_id"""


def normalize_run_ids(run_ids: Iterable[str]) -> set[str]:
    """Return the run ids as a set. Accepts a single id or an iterable of ids."""
    return {run_ids} if isinstance(run_ids, str) else set(run_ids)


class RunLedger:
    """Reads and appends to a store's run events table."""

    def __init__(self, store: "CoreStore"):
        self._store = store
        self._hidden_as_of: tuple[set[str], dict[str, str]] = set(), {}

    def events(self) -> DataFrame:
        """Return all raw ledger events."""
        return self._store.stored(RUN_EVENTS)

    def runs(self) -> DataFrame:
        """Return one row per run with its ``state``, timestamps, sources read and manifest."""
        return self._store.spark.sql(RUNS_SQL, events=self.events())

    def find(self, run_id: str) -> Row | None:
        """Return the :meth:`runs` row for ``run_id``, or ``None`` if there is none."""
        return self.runs().where(F.col("run_id") == run_id).first()

    def hidden(self) -> dict[str, str]:
        """Return the state of each run that readers must skip, cached until ledger files change."""
        if not self._store.has(RUN_EVENTS):
            return {}
        files, (cached_files, hidden_runs) = (
            set(self.events().inputFiles()),
            self._hidden_as_of,
        )
        if not files or files != cached_files:
            hidden_df = (
                self.runs().where(F.col("state") != FINISHED).select("run_id", "state")
            )
            hidden_runs = dict(collect_config_rows(hidden_df, MAX_HIDDEN_RUNS))
            self._hidden_as_of = files, hidden_runs
        return dict(hidden_runs)

    def withdrawn(self) -> set[str]:
        """Return the ids of withdrawn runs."""
        return {run_id for run_id, state in self.hidden().items() if state == WITHDRAWN}

    def note_load(
        self, event: str, run_id: str, sources_read: list, manifest: list
    ) -> None:
        """Record that a load has opened or finished its run."""
        entry = {"run_id": run_id, "sources_read": sources_read, "manifest": manifest}
        self._enter(event, self._as_table([entry]), 0)

    def adopt(self, manifests_df: DataFrame) -> None:
        """Record a new ``manifest`` for each ``run_id``."""
        self._enter(ADOPTED, manifests_df, self._next_turn())

    def withdraw(self, run_ids: Iterable[str], reason: str | None = None) -> list[str]:
        """Atomically hide runs from readers. Return the ids that were not already withdrawn."""
        changed_ids = normalize_run_ids(run_ids) - self.withdrawn()
        if len(changed_ids | set(self.hidden())) > MAX_HIDDEN_RUNS:
            raise ValueError(
                f"At most {MAX_HIDDEN_RUNS} runs can be hidden; export the rest."
            )
        return self._decide(WITHDRAWN, changed_ids, reason)

    def reinstate(self, run_ids: Iterable[str], reason: str | None = None) -> list[str]:
        """Undo :meth:`withdraw` and return the reinstated ids. Raise if any run was purged."""
        changed_ids = normalize_run_ids(run_ids) & self.withdrawn()
        is_purged = (F.col("event") == PURGED) & F.col("run_id").isin(
            sorted(changed_ids)
        )
        if purged := self.events().where(is_purged).first():
            raise ValueError(
                f"The rows of run {purged.run_id} are not in this store any more."
            )
        return self._decide(REINSTATED, changed_ids, reason)

    def take_over(self, source_ledger: "RunLedger") -> None:
        """Copy another ledger, marking withdrawn runs as purged since their rows were not copied."""
        withdrawn_df = (
            source_ledger.runs()
            .where(F.col("state") == WITHDRAWN)
            .select("run_id", "decision")
        )
        event = F.when(F.col("turn") == F.col("decision"), PURGED).otherwise(
            F.col("event")
        )
        entries_df = (
            source_ledger.events()
            .join(withdrawn_df, "run_id", "left")
            .withColumn("event", event)
        )
        self._store.append(RUN_EVENTS, entries_df.drop("decision").hint("rebalance"))

    def _decide(self, event: str, run_ids: set[str], reason: str | None) -> list[str]:
        if run_ids:
            entries_df = self._as_table(
                [{"run_id": run_id, "reason": reason} for run_id in sorted(run_ids)]
            )
            self._enter(event, entries_df, self._next_turn())
        return sorted(run_ids)

    def _next_turn(self) -> int:
        return (self.events().select(F.max("turn")).first()[0] or 0) + 1

    def _as_table(self, entries: list[dict]) -> DataFrame:
        parsed = F.from_json(
            F.lit(json.dumps(entries)), ArrayType(LEDGER_SCHEMAS[RUN_EVENTS])
        )
        return self._store.spark.range(0, 1, 1, 1).select(F.inline(parsed))

    def _enter(self, event: str, entries_df: DataFrame, sequence_number: int) -> None:
        """Append the entries as a single file so they become visible atomically."""
        event_columns = {
            "event": F.lit(event),
            "turn": F.lit(sequence_number),
            "noted_at": F.current_timestamp(),
        }
        self._store.append(
            RUN_EVENTS, entries_df.withColumns(event_columns).coalesce(1)
        )
