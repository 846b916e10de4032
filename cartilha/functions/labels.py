"""Report labels for gap-to-target status and rate trends."""

from pyspark.sql import Column
from pyspark.sql.functions import when

# Target status labels, and the exclusive gap thresholds (percentage points) for at-risk and critical.
TARGET_MET = "Meta atingida"
ON_TRACK = "No caminho"
AT_RISK = "Em risco"
CRITICAL = "Crítico"
NO_TARGET = "Sem meta"
AT_RISK_GAP = 20
CRITICAL_GAP = 40

# Trend labels.
ADVANCED = "Avançou"
STABLE = "Estável"
REGRESSED = "Regrediu"


def standing(gap: Column, null_label: str = ON_TRACK) -> Column:
    """Return the status label for a gap (target minus rate).

    Published reports show a location without a target as on track; override this with `null_label`.
    """
    return (
        when(gap > CRITICAL_GAP, CRITICAL)
        .when(gap > AT_RISK_GAP, AT_RISK)
        .when(gap > 0, ON_TRACK)
        .when(gap.isNotNull(), TARGET_MET)
        .otherwise(null_label)
    )


def trend(change: Column, null_label: str = STABLE) -> Column:
    """Return the trend label for a change in percentage points, with no tolerance around zero."""
    return (
        when(change.isNull(), null_label)
        .when(change > 0, ADVANCED)
        .when(change < 0, REGRESSED)
        .otherwise(STABLE)
    )
