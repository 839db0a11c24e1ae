"""Ranking rules and the three presets.

The ranking exists in three historical forms — a Hive statement, a
four-job MapReduce chain and an RDD program — which agree on the idea
(question to accepted answer, at least 5 s, mean per author, ascending) but
differ on edge cases. Each difference is one field of :class:`RankingRules`.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class RankingRules:
    """How a ranking treats time precision, dirty dates and user rows.

    precision: ``"seconds"`` cuts each date to whole epoch seconds before
        subtracting (so a 4.2 s gap can count as 5 s); ``"millis"`` keeps
        milliseconds and reports the mean in seconds.
    require_question_type: the question must have ``post_type_id`` 1; when
        false, any post with an accepted answer is a question.
    on_missing_date / on_malformed_date: ``"drop"`` removes the post,
        ``"zero"`` reads the date as epoch 0.
    drop_user_zero: users row 0 is left out of the result.
    collapse_duplicate_users: one result row per distinct
        ``(user_id, display_name)`` instead of one per matching users row.
    min_latency_seconds: pairs faster than this are dropped before averaging.
    """

    precision: str = "seconds"
    require_question_type: bool = True
    on_missing_date: str = "drop"
    on_malformed_date: str = "drop"
    drop_user_zero: bool = False
    collapse_duplicate_users: bool = True
    min_latency_seconds: int = 5

    def __post_init__(self) -> None:
        if self.precision not in ("seconds", "millis"):
            raise ValueError(f"precision must be 'seconds' or 'millis', not {self.precision!r}")
        for name in ("on_missing_date", "on_malformed_date"):
            if getattr(self, name) not in ("drop", "zero"):
                raise ValueError(f"{name} must be 'drop' or 'zero'")

    @property
    def min_latency(self) -> int:
        """The threshold in the unit of ``precision``."""
        return self.min_latency_seconds * (1 if self.precision == "seconds" else 1000)

    @property
    def units_per_second(self) -> int:
        return 1 if self.precision == "seconds" else 1000

    def with_options(self, **changes) -> RankingRules:
        return replace(self, **changes)


# The Hive statement: whole seconds, dirty dates dropped, one row per (id, name).
HIVE = RankingRules()

# The MapReduce chain: milliseconds, missing or malformed dates read as epoch 0,
# one row per matching users row.
MAPREDUCE = RankingRules(
    precision="millis",
    on_missing_date="zero",
    on_malformed_date="zero",
    collapse_duplicate_users=False,
)

# The RDD program: any post type may be the question, blank dates dropped,
# malformed ones read as 0, user 0 dropped, one row per matching users row.
RDD = RankingRules(
    precision="millis",
    require_question_type=False,
    on_missing_date="drop",
    on_malformed_date="zero",
    drop_user_zero=True,
    collapse_duplicate_users=False,
)

PRESETS = {"hive": HIVE, "mapreduce": MAPREDUCE, "rdd": RDD}
