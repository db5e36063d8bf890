"""Run parameters of the fleet pipeline.

All defaults describe the daily build: catch years 2020-2025, account years
2020-2024, the current and prior catch year, the year vessel age is measured
at, the accounts statement type and the focal lender's identity.
"""

from __future__ import annotations

from dataclasses import dataclass, field


# Lender segment labels: focal lender only, focal and another lender, another
# lender only, neither (liens but no classifiable holder). Companies without
# liens get no label.
SEGMENT_FOCAL_ONLY = "DNB only"
SEGMENT_BOTH = "DNB + other"
SEGMENT_OTHER_ONLY = "Other bank"
SEGMENT_NEITHER = "No bank lien"


@dataclass(frozen=True)
class FleetParams:
    catch_years: tuple[int, int] = (2020, 2025)
    account_years: tuple[int, int] = (2020, 2024)
    current_year: int = 2024
    prior_year: int = 2023
    age_year: int = 2026
    statement_type: str = "R"
    # Focal lender: company ids and a case-insensitive name fragment.
    focal_ids: tuple[str, ...] = ("970100001", "970100017")
    focal_name_pattern: str = "havbank"
    # Rights-holder role in a lien document.
    rights_role: str = "rollegruppe.rett"
    # Ledger sources kept for the latest-event view, and the column stem each
    # one gets; a source mapped to None passes the filter but has no columns.
    event_sources: tuple[tuple[str, str | None], ...] = (
        ("fiskeridir_vessel", "vessel"),
        ("roller", "roller"),
        ("enheter", "enheter"),
        ("kunngjoring", "kunngj"),
        ("doffin", None),
    )
    announcement_source: str = "kunngjoring"
    ledger_files: int = 60
    crosswalk_files: int = 5
    extra: dict = field(default_factory=dict, compare=False)

    @property
    def catch_year_list(self) -> list[int]:
        lo, hi = self.catch_years
        return list(range(lo, hi + 1))

    @property
    def event_source_names(self) -> list[str]:
        return [s for s, _ in self.event_sources]


DEFAULT = FleetParams()
