"""Shared fragments of the reference SQL texts (DuckDB dialect) used as test oracles."""

from cellmix.presets import POPULATIONS

TOTAL = " + ".join(POPULATIONS)


def long_union(source: str, ids: str) -> str:
    """SQL that turns the five count columns of ``source`` into rows (duplicates kept)."""
    parts = [f"SELECT {ids}, '{p}' AS population, {p} AS count FROM {source}" for p in POPULATIONS]
    return "\nUNION ALL ".join(parts)


POPULATION_ORDER = "(VALUES " + ", ".join(f"('{p}', {i + 1})" for i, p in enumerate(POPULATIONS)) + ") AS pops(population, ordinal)"

PERCENT = "CAST(100.0 AS DOUBLE) * count / NULLIF(total_count, 0)"

# Views that the tests make of the selected samples, with `total_count`.
COMPARISON_COHORT_VIEW = "comparison_cohort"
BASELINE_COHORT_VIEW = "baseline_cohort"


def long_pct(source: str, ids: str) -> str:
    """Long rows of ``source`` with a ``percentage`` column."""
    return f"SELECT {ids}, population, {PERCENT} AS percentage FROM ({long_union(source, ids + ', total_count')}) u"


def arm_stats(
    source: str, arm: str, a: str, b: str, na: str, nb: str,
    groups: list[str] | None = None, counts: bool = False, value: str = "percentage",
    n_suffix: str = "",
) -> str:
    """Per-measure statistics of two arms from a long ``source`` (population, arm, value)."""
    groups = groups or []
    gsel = "".join(f"{g}, " for g in groups)
    cnt = (
        f", count(CASE WHEN {arm} = '{a}' THEN {value} END) AS n_{na}{n_suffix}"
        f", count(CASE WHEN {arm} = '{b}' THEN {value} END) AS n_{nb}{n_suffix}"
        if counts else ""
    )
    if groups:
        frm = f"FROM {source}"
        gby = f"GROUP BY {', '.join(groups)}, population"
        order = f"ORDER BY {', '.join(groups)}, population"
        pop = "population"
    else:
        frm = f"FROM {POPULATION_ORDER} LEFT JOIN {source} s ON s.population = pops.population"
        gby = "GROUP BY pops.population, pops.ordinal"
        order = "ORDER BY _ord"
        pop = "pops.ordinal AS _ord, pops.population"
    return f"""
SELECT {gsel}population, {na}_mean, {na}_std, {nb}_mean, {nb}_std,
  {na}_mean - {nb}_mean AS mean_difference{', n_' + na + n_suffix + ', n_' + nb + n_suffix if counts else ''}
FROM (
  SELECT {gsel}{pop} AS population,
    avg(CASE WHEN {arm} = '{a}' THEN {value} END) AS {na}_mean,
    stddev_samp(CASE WHEN {arm} = '{a}' THEN {value} END) AS {na}_std,
    avg(CASE WHEN {arm} = '{b}' THEN {value} END) AS {nb}_mean,
    stddev_samp(CASE WHEN {arm} = '{b}' THEN {value} END) AS {nb}_std{cnt}
  {frm} {gby}
) x {order}
"""
