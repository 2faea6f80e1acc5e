"""A Spark lakehouse for property listings: from landed search pages to market metrics."""

from hearthlake.session import build_session
from hearthlake.sources.lake import Lake

__all__ = ["Lake", "build_session"]
