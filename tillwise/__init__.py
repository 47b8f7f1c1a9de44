"""Customer segmentation and retention analytics on Spark."""

from tillwise.operators.features import customer_features
from tillwise.policy import Policy, SegmentRule
from tillwise.session import build_session

__all__ = ["Policy", "SegmentRule", "build_session", "customer_features"]
