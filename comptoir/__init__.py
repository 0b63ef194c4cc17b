"""Comptoir: a Spark sales data warehouse for an online shop, from raw exports to reports."""

from comptoir.rules import DEFAULT_RULES, Rules
from comptoir.session import build_session

__all__ = ["DEFAULT_RULES", "Rules", "build_session"]
