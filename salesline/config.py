"""Business rules of the sales data, kept as plain configuration.

Every operator takes its constants from here by default, so a caller can
pass a modified copy (``dataclasses.replace``) without touching the code.
The values are the ones the sales reports and the warehouse were designed
around; their spelling is part of the data and is kept exactly.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Month names 1..12 as the warehouse stores them (month 4 is spelt "April").
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "April", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)

# Warehouse code -> warehouse location.
WAREHOUSE_NAMES = {
    111: "COCHABAMBA",
    161: "POTOSI",
    162: "ORURO",
    163: "SUCRE",
    164: "SANTA_CRUZ",
    165: "LA_PAZ",
    166: "TARIJA",
    411: "SANTIVAÑEZ",
    413: "SANTIVAÑEZ",
}

# Department code (vendor code div 10) -> department name.
DEPARTMENT_NAMES = {
    1: "COCHABAMBA",
    2: "LA_PAZ",
    3: "ORURO",
    4: "POTOSI",
    5: "SUCRE",
    6: "SANTA_CRUZ",
    7: "TARIJA",
}

# First two characters of a project code -> project location.
PROJECT_PREFIX_LOCATIONS = {
    "AB": "COCHABAMBA",
    "AC": "CHUQUISACA",
    "AL": "LA_PAZ",
    "AO": "ORURO",
    "AP": "POTOSI",
    "AS": "SANTA_CRUZ",
    "AT": "TARIJA",
    "AZ": "TARIJA",
    "B-": "BAJAS_OTROS",
    "C-": "INVESTIGACION",
    "RF": "INVESTIGACION",
}

# Product code suffix -> product type; checked before the service prefix.
PRODUCT_SUFFIX_TYPES = {"P": "PRODUCIDO", "C": "COMPRADO", "E": "INTERESES"}


@dataclass(frozen=True)
class Tiers:
    """Left-closed bins: value in [edges[i], edges[i+1]) gets labels[i]."""

    edges: tuple[float, ...]
    labels: tuple[str, ...]


# Client frequency tiers over the number of lines bought.
FREQUENCY_TIERS = Tiers(edges=(0, 5, 11), labels=("OCACIONAL", "HABITUAL", "FRECUENTE"))
# Client volume tiers over the mean net amount per line.
VOLUME_TIERS = Tiers(edges=(0, 1259.709, 4928.304), labels=("PEQUENO", "MEDIANO", "GRANDE"))


@dataclass(frozen=True)
class ReportLayout:
    """Where things sit in a sales report workbook.

    A sheet starts with ``preamble_rows`` rows of titles and labels. After
    them each sale header row is followed by its product rows. A row is a
    product row when its first cell is longer than ``max_header_code_len``
    characters or starts with one of ``product_prefixes``.
    """

    preamble_rows: int = 16
    max_header_code_len: int = 10
    product_prefixes: tuple[str, ...] = ("ZT10", "ZT20")
    # Cell positions on a sale header row.
    header_cells: dict = field(default_factory=lambda: {
        "sale_id": 0, "sale_date": 1, "warehouse_id": 3, "register_id": 4,
        "fx_rate": 5, "client_id": 6, "client_name": 7, "vendor_id": 8,
        "project_id": 9,
    })
    # Cell positions on a product row.
    product_cells: dict = field(default_factory=lambda: {
        "product_id": 0, "product_name": 2, "product_line": 4, "quantity": 6,
        "gross": 7, "discount": 8, "invoiced": 9, "tax": 10, "net": 11,
        "cash": 12, "credit": 13,
    })
    # Rows per bucket of the two-level header scan (bounds one task's window).
    scan_bucket_rows: int = 1 << 16


@dataclass(frozen=True)
class CleaningRules:
    """Repairs applied to flat sales lines, in pipeline order."""

    service_prefix: str = "Z"
    service_line: str = "SERVICIO"
    discontinued_line: str = "ELIMINADO"
    unknown_line: str = "DESCONOCIDO"
    plain_project: str = "VP"
    invoiced_default: float = 0.0
    fx_low: float = 6.86
    fx_high: float = 6.96
    fx_default: float = 6.96
    small_discount_floor: float = -1.0


@dataclass(frozen=True)
class EnrichmentRules:
    """Lookups and labels used when enriching clean sales lines."""

    month_names: tuple[str, ...] = MONTH_NAMES
    warehouse_names: dict = field(default_factory=lambda: dict(WAREHOUSE_NAMES))
    department_names: dict = field(default_factory=lambda: dict(DEPARTMENT_NAMES))
    project_prefix_locations: dict = field(default_factory=lambda: dict(PROJECT_PREFIX_LOCATIONS))
    # Project codes starting with this prefix are always in COCHABAMBA.
    project_override_prefix: str = "ACB"
    project_override_location: str = "COCHABAMBA"
    product_suffix_types: dict = field(default_factory=lambda: dict(PRODUCT_SUFFIX_TYPES))
    service_prefix: str = "Z"
    service_type: str = "SERVICIO"
    unknown_type: str = "DESCONOCIDO"
    unknown_vendor_name: str = "desconocido"
    # Client codes merged after tiering (alias -> canonical code).
    client_aliases: dict = field(default_factory=lambda: {"o": "O", "p1-006": "P1-006"})
    # The anonymous walk-in client: always in the lowest frequency tier.
    anonymous_client: str = "O"
    anonymous_frequency_tier: str = "OCACIONAL"
    plain_project: str = "VP"
    frequency_tiers: Tiers = FREQUENCY_TIERS
    volume_tiers: Tiers = VOLUME_TIERS


@dataclass(frozen=True)
class TargetRules:
    """Band of a monthly target: [low * target, high * target]."""

    low: str = "0.6"
    high: str = "1.2"


CLEANING = CleaningRules()
ENRICHMENT = EnrichmentRules()
REPORTS = ReportLayout()
TARGETS = TargetRules()
