"""Configuration for the years and months that the jobs process."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Scope:
    """The source years to load, creation months to keep in Silver, and vote years to include in Gold (None for all)."""

    source_years: tuple[int, ...] = (2022, 2023)
    months: tuple[int, ...] = (1, 2, 3, 4)
    gold_years: tuple[int, ...] | None = (2023,)

    def __post_init__(self) -> None:
        if not self.source_years or len(set(self.source_years)) < len(
            self.source_years
        ):
            raise ValueError(
                f"source years must be distinct and at least one, not {self.source_years}"
            )
        if not self.months or not all(1 <= month <= 12 for month in self.months):
            raise ValueError(f"months must be some of 1 to 12, not {self.months}")
        if self.gold_years is not None and not self.gold_years:
            raise ValueError("Gold years must be at least one, or None for all")


DEFAULT_SCOPE = Scope()
FULL_YEARS = Scope(months=tuple(range(1, 13)), gold_years=None)
