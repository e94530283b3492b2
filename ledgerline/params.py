"""Parameters of the collections panel and the dashboard filters.

Every label, year and threshold that a query depends on lives here, so a job can be
re-aimed at another panel (other years, other summary labels, another flagship region)
without touching the query code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Labels of the six summary rows of a collections sheet, in sheet order.
SUMMARY_LABELS = (
    "Total Bureau Operations",
    "Total Non-Bureau Operations",
    "Others",
    "Total Gross Collection",
    "Tax Refund",
    "Total Collection - Net of Tax Refund",
)

# A sheet label that starts like one of these names a region row even when the region
# catalog does not list it (case-insensitive, anchored at the start of the label).
REGION_LABEL_PATTERN = r"(?i)^(Region\s+(I|V|X)|Cordillera|National Capital|Bangsamoro|Large Taxpayer)"

# Footnote lines of a sheet: these prefixes mark notes, sources and numbered footnotes.
FOOTNOTE_PATTERN = r"^(\*|Source|Notes:|\d{1,2}/)"

ROW_CLASSES = ("region", "province_city", "summary")


@dataclass(frozen=True)
class PanelParams:
    """Constants of one yearly collections panel."""

    first_year: int = 2005
    last_year: int = 2024
    net_label: str = "Total Collection - Net of Tax Refund"
    gross_label: str = "Total Gross Collection"
    refund_label: str = "Tax Refund"
    summary_region: str = "SUMMARY"
    excluded_entity: str = "Large Taxpayers Service"
    flagship_region: str = "Capital Metro Region (CMR)"
    event_years: tuple[int, ...] = (2020, 2021)
    pre_event_year: int = 2019
    event_year: int = 2020
    recovery_year: int = 2022
    pivot_years: tuple[int, ...] = (2018, 2019, 2020, 2021, 2022, 2023, 2024)
    light_event_years: tuple[int, ...] = (2019, 2020, 2021, 2022)
    # (label, first year, last year); labels use an en dash.
    buckets: tuple[tuple[str, int, int], ...] = (
        ("2005–2009", 2005, 2009),
        ("2010–2014", 2010, 2014),
        ("2015–2019", 2015, 2019),
        ("2020–2024", 2020, 2024),
    )
    summary_labels: tuple[str, ...] = SUMMARY_LABELS
    region_label_pattern: str = REGION_LABEL_PATTERN
    footnote_pattern: str = FOOTNOTE_PATTERN

    @property
    def years(self) -> list[int]:
        return list(range(self.first_year, self.last_year + 1))

    @property
    def n_periods(self) -> int:
        return self.last_year - self.first_year

    @property
    def year_regex(self) -> str:
        """Regex that finds a panel year written in ASCII digits inside free text."""
        return year_alternation(self.first_year, self.last_year)


def year_alternation(first: int, last: int) -> str:
    """Word-bounded regex matching the years first..last, grouped by decade."""
    parts = []
    y = first
    while y <= last:
        decade_end = min(last, y - y % 10 + 9)
        stem = str(y)[:3]
        lo, hi = y % 10, decade_end % 10
        parts.append(f"{stem}\\d" if (lo, hi) == (0, 9) else f"{stem}[{lo}-{hi}]")
        y = decade_end + 1
    return r"\b(" + "|".join(parts) + r")\b"


@dataclass(frozen=True)
class Filters:
    """Dashboard filter choice: year bounds, one region and a set of row classes.

    A bound of 0 or None, an empty region and an empty row-class list mean "any".
    """

    year_min: int | None = None
    year_max: int | None = None
    region: str | None = None
    row_types: tuple[str, ...] = field(default_factory=tuple)
    metric: str = "amount_millions"


@dataclass(frozen=True)
class CustomerParams:
    """Constants of the customer workshop tables."""

    upper_regions: tuple[str, ...] = ("CMR", "HAR", "RAR")
    flagship_region: str = "CMR"
    segments: tuple[str, ...] = ("ENTERPRISE", "SME")
    statuses: tuple[str, ...] = ("active", "inactive")
    id_pattern: str = r"^C\d+$"
    min_rows: int = 20
    focus_segment: str = "ENTERPRISE"


DEFAULT_PANEL = PanelParams()
DEFAULT_CUSTOMERS = CustomerParams()
