"""The bulk and strict load profiles."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LoadProfile:
    """Options for handling missing, ambiguous or invalid input during a load.

    Attributes:
        blank_measure: Value stored for a blank air time or distance.
        exact_flags: Whether only an uppercase ``Y`` marks a duplicate.
        every_match: Whether a duplicate code yields one row per match instead of only the first.
        whole_files: Whether one rejected line causes its entire file to be rejected.
    """

    blank_measure: int | None
    exact_flags: bool
    every_match: bool
    whole_files: bool


BULK = LoadProfile(
    blank_measure=0, exact_flags=False, every_match=True, whole_files=False
)
STRICT = LoadProfile(
    blank_measure=None, exact_flags=True, every_match=False, whole_files=True
)

PROFILES = {"bulk": BULK, "strict": STRICT}
