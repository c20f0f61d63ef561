"""matchframe: match-telemetry analytics as Spark DataFrame jobs.

Landed match and timeline documents are deduplicated into one kept copy per
match, flattened into participant, frame and kill-event tables, and turned
into per-minute series, farming reports, z-score and pace flags, and
per-participant isolation-forest and random-forest models.  Every operator is
a DataFrame-to-DataFrame function, so the jobs in :mod:`matchframe.plans`
are compositions that Catalyst plans as a whole.
"""

__version__ = "0.1.0"

METRICS = (
    "cs",
    "gold",
    "kills",
    "assists",
    "deaths",
    "damage_done",
    "damage_received",
)
"""The seven per-minute metrics, in the order the models use them."""

MATCH_KEY = ("match_id",)
PARTICIPANT_KEY = ("match_id", "participant_id")
