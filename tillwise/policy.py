"""Business rules for data cleaning, feature engineering and segmentation."""

from __future__ import annotations

from dataclasses import dataclass

SCORE_RANGE = range(1, 6)


def scores_at_least(score: int) -> range:
    """Return the range from ``score`` to the maximum score, inclusive."""
    return range(score, SCORE_RANGE.stop)


def scores_at_most(score: int) -> range:
    """Return the range from the minimum score to ``score``, inclusive."""
    return range(SCORE_RANGE.start, score + 1)


@dataclass(frozen=True)
class SegmentRule:
    """Assigns a segment to customers whose recency, frequency and monetary scores are all in range."""

    segment: str
    r: range = SCORE_RANGE
    f: range = SCORE_RANGE
    m: range = SCORE_RANGE

    def matches(self, r: int, f: int, m: int) -> bool:
        """Return whether the given RFM scores satisfy this rule."""
        return r in self.r and f in self.f and m in self.m


# The standard segments. The first matching rule wins, and reports list segments in this order.
# "At Risk" shadows "Can't Lose Them", which stays empty unless a policy gives it higher precedence.
STANDARD_RULES = (
    SegmentRule("Champions", r=scores_at_least(4), f=scores_at_least(4)),
    SegmentRule(
        "Loyal Customers",
        r=scores_at_least(2),
        f=scores_at_least(3),
        m=scores_at_least(3),
    ),
    SegmentRule(
        "Potential Loyalists",
        r=scores_at_least(3),
        f=scores_at_most(3),
        m=scores_at_least(3),
    ),
    SegmentRule("New Customers", r=scores_at_least(4), f=scores_at_most(2)),
    SegmentRule(
        "Promising", r=scores_at_least(3), f=scores_at_least(2), m=scores_at_least(2)
    ),
    SegmentRule(
        "At Risk", r=scores_at_most(2), f=scores_at_least(3), m=scores_at_least(3)
    ),
    SegmentRule(
        "Can't Lose Them",
        r=scores_at_most(2),
        f=scores_at_least(4),
        m=scores_at_least(4),
    ),
    SegmentRule(
        "Need Attention",
        r=scores_at_most(2),
        f=scores_at_least(2),
        m=scores_at_least(2),
    ),
    SegmentRule("Lost"),
)
SEGMENTS = tuple(rule.segment for rule in STANDARD_RULES)

# Non-merchandise stock codes: postage, fees, discounts, samples and manual entries.
SERVICE_CODES = ("POST", "D", "M", "BANK CHARGES", "PADS", "DOT", "AMAZONFEE", "S")


@dataclass(frozen=True)
class Policy:
    """Rules and thresholds for deriving customer features from invoice lines.

    Attributes:
        service_codes: Upper-case stock codes whose lines are dropped.
        return_prefix: Case-sensitive invoice number prefix that identifies a credit note.
        promo_months: Months in which an order counts as promotion-driven.
        satisfaction_percentile: Satisfied customers have a return rate below this percentile.
        satisfaction_min_orders: Minimum order count for a satisfied customer.
        tier_percentiles: Spend percentiles at which the Mid and High tiers begin.
        loyal_max_dependency: Exclusive upper bound on the dependency score for revenue-based loyalty.
        loyal_max_recency: Maximum days since the last purchase for behaviour-based loyalty.
        segment_rules: Rules evaluated in order to assign a customer's segment.
    """

    service_codes: tuple[str, ...] = SERVICE_CODES
    return_prefix: str = "C"
    promo_months: tuple[int, ...] = (11, 12)
    satisfaction_percentile: int = 75
    satisfaction_min_orders: int = 2
    tier_percentiles: tuple[int, int] = (33, 66)
    loyal_max_dependency: float = 0.5
    loyal_max_recency: int = 90
    segment_rules: tuple[SegmentRule, ...] = STANDARD_RULES


DEFAULT_POLICY = Policy()
