"""Locations: warehouses, vendor departments and project sites."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from salesline.config import ENRICHMENT, EnrichmentRules


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_map(mapping: dict) -> Column:
    """A map literal built from a Python dict (evaluated JVM-side, no join)."""
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def lookup(mapping: dict, key) -> Column:
    """``mapping[key]``, or null when the key is absent or null."""
    return F.try_element_at(literal_map(mapping), _col(key))


def warehouse_name(warehouse_id, rules: EnrichmentRules = ENRICHMENT) -> Column:
    return lookup(rules.warehouse_names, warehouse_id)


def vendor_department(vendor_id) -> Column:
    """Department code of a vendor: its code divided by 10, truncated toward zero."""
    return (_col(vendor_id) / F.lit(10)).cast("int")


def department_name(department_id, rules: EnrichmentRules = ENRICHMENT) -> Column:
    return lookup(rules.department_names, department_id)


def project_location(project_id, department_name_col, rules: EnrichmentRules = ENRICHMENT) -> Column:
    """Where a project is: the override prefix, else the code's two-letter prefix, else the department."""
    project_id = _col(project_id)
    return F.coalesce(
        F.when(project_id.startswith(rules.project_override_prefix), F.lit(rules.project_override_location)),
        lookup(rules.project_prefix_locations, F.substring(project_id, 1, 2)),
        _col(department_name_col),
    )


def project_flag(project_id, rules: EnrichmentRules = ENRICHMENT) -> Column:
    """'F' for a plain sale (exactly 'VP'), 'T' for anything else, null included."""
    return F.when(_col(project_id) == rules.plain_project, "F").otherwise("T")
