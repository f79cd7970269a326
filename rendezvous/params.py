"""Job parameters with the defaults of the encounter jobs."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class ResampleParams:
    increment_s: int = 600
    max_gap_s: int = 3600
    extrapolate: bool = True
    # Dead reckoning historically read the deduplicated course (radians) as degrees,
    # so every vessel heads almost north; True uses the real course.
    true_course: bool = False
    # Interpolate longitude the short way across the dateline.
    wrap_longitude: bool = False


@dataclass(frozen=True)
class CreateParams:
    max_encounter_dist_km: float = 0.5
    min_encounter_time_minutes: float = 60.0
    max_tracked_distances: int = 100
    # Radius of the neighbour search; None means the encounter radius.
    adjacency_dist_km: float | None = None
    resample: ResampleParams = field(default_factory=ResampleParams)

    def __post_init__(self):
        if not 0 < self.max_encounter_dist_km:
            raise ValueError("max_encounter_dist_km must be positive")

    @property
    def neighbour_km(self) -> float:
        return self.adjacency_dist_km if self.adjacency_dist_km is not None else self.max_encounter_dist_km


@dataclass(frozen=True)
class MergeParams:
    min_hours_between_encounters: float = 4.0
    min_encounter_time_minutes: float | None = 120.0
    min_distance_from_port_m: float = 10_000.0
    # Join the spatial measures on the normalised cell code.
    normalized_gridcode: bool = False
