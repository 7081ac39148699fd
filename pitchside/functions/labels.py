"""Display labels as SQL expression text: statuses, phases, trends, freshness, competitions."""

from __future__ import annotations

from pitchside.functions.text import fold_accents, lit

# Match statuses grouped into the buckets shown next to fixtures.
STATUS_BUCKETS = {
    "live": ("IN_PLAY", "PAUSED", "LIVE"),
    "done": ("FINISHED", "AWARDED"),
    "next": ("SCHEDULED", "TIMED"),
    "postponed": ("POSTPONED",),
    "cancelled": ("CANCELLED",),
    "suspended": ("SUSPENDED",),
}


def status_bucket(status: str) -> str:
    """live / done / next / postponed / cancelled / suspended / other."""
    cases = " ".join(
        f"WHEN upper({status}) IN ({', '.join(lit(s) for s in values)}) THEN {lit(bucket)}"
        for bucket, values in STATUS_BUCKETS.items()
    )
    return f"(CASE {cases} ELSE 'other' END)"


def stage_label(stage: str) -> str:
    """'GROUP_STAGE' -> 'Group Stage'."""
    return f"initcap(replace(lower({stage}), '_', ' '))"


def phase_label(stage: str, group_name: str, matchday: str) -> str:
    """'STAGE | GROUP' when a group is known, else 'Matchday n', else the stage, else 'Schedule'."""
    return (
        f"(CASE WHEN {group_name} IS NOT NULL THEN concat_ws(' | ', {stage}, {group_name}) "
        f"WHEN {matchday} IS NOT NULL THEN concat('Matchday ', {matchday}) "
        f"WHEN {stage} IS NOT NULL THEN {stage} ELSE 'Schedule' END)"
    )


def trend_label(delta: str) -> str:
    """'↑n' for a gain, '↓n' for a loss, '=' for no change."""
    return f"(CASE WHEN {delta} > 0 THEN concat('↑', {delta}) WHEN {delta} < 0 THEN concat('↓', abs({delta})) ELSE '=' END)"


def freshness_hours(ts: str, now: str) -> str:
    """Whole hours between a timestamp and ``now``."""
    return f"timestampdiff(HOUR, {ts}, {now})"


def duration_label(ms: str) -> str:
    """Milliseconds as text: '850 ms', '12.5 s' or '3.2 min'."""
    return (
        f"(CASE WHEN {ms} IS NULL THEN NULL WHEN {ms} < 1000 THEN concat({ms}, ' ms') "
        f"WHEN {ms} < 60000 THEN concat(round({ms} / 1000.0, 1), ' s') "
        f"ELSE concat(round({ms} / 60000.0, 1), ' min') END)"
    )


def competition_display(name: str, competition_id: str) -> str:
    """Competition name, else 'Competition <id>', white space collapsed and accents folded."""
    text = f"coalesce({name}, concat('Competition ', {competition_id}))"
    return f"trim(regexp_replace({fold_accents(text)}, '\\\\s+', ' '))"


def birth_date_from_year(year: str) -> str:
    """1 January of a birth year."""
    return f"make_date({year}, 1, 1)"
