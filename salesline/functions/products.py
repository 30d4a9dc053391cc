"""Product attributes derived from product codes and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesline.config import ENRICHMENT, EnrichmentRules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def code_suffix(code) -> Column:
    """Last character of a code; the empty code gives the empty string."""
    return F.substring(_col(code), -1, 1)


def code_prefix(code, n: int = 2) -> Column:
    """First ``n`` characters of a code."""
    return F.substring(_col(code), 1, n)


def is_service_code(code, prefix: str = ENRICHMENT.service_prefix) -> Column:
    """Case-sensitive service test on a product code."""
    return _col(code).startswith(prefix)


def product_type(code, rules: EnrichmentRules = ENRICHMENT) -> Column:
    """Type of a product from its code.

    A known suffix wins over the service prefix: 'Z1P' is PRODUCIDO.
    """
    code = _col(code)
    expr = None
    for suffix, label in rules.product_suffix_types.items():
        cond = code.endswith(suffix)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    expr = expr.when(code.startswith(rules.service_prefix), rules.service_type)
    return expr.otherwise(rules.unknown_type)


def unit_price(gross, quantity) -> Column:
    """gross / quantity as a double; null when quantity is 0 or null."""
    return F.try_divide(_col(gross).cast("double"), _col(quantity).cast("double"))
