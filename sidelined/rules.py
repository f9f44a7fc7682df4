"""Football category mappings and the thresholds that define the study."""

from dataclasses import dataclass, field

# Keywords used to classify an injury reason into a group. The first matching group takes precedence.
INJURY_KEYWORDS = {
    "muscle": (
        "muscle",
        "strain",
        "tear",
        "fiber",
        "hamstring",
        "calf",
        "adductor",
        "groin",
        "quadriceps",
        "fatigue",
        "stiffness",
        "sore",
    ),
    "ligament": (
        "ligament",
        "acl",
        "mcl",
        "cruciate",
        "syndesm",
        "collateral",
        "sprain",
    ),
    "tendon": ("tendon", "achilles", "patellar", "tendinitis", "tendinopathy", "heel"),
    "joint_cartilage": (
        "meniscus",
        "cartilage",
        "joint",
        "capsular",
        "patella",
        "kneecap",
        "hip",
        "knee",
    ),
    "bone_fracture": (
        "fracture",
        "broken",
        "crack",
        "stress",
        "bone",
        "splinter",
        "fissure",
        "toe",
        "shin",
    ),
    "contusion_bruise": ("bruise", "contusion", "knock", "impact", "dead leg"),
    "spine_back": ("back", "spine", "lumbar", "cervical", "disc", "vertebra"),
    "surgery_postop": ("surgery", "arthroscopy", "operation", "post"),
    "illness_infection": (
        "flu",
        "virus",
        "infection",
        "covid",
        "corona",
        "pneumonia",
        "ill",
        "fever",
        "influenza",
    ),
    "other_medical": (
        "heart",
        "lung",
        "kidney",
        "cancer",
        "tumor",
        "blood",
        "stroke",
        "depression",
        "appendectomy",
        "eye",
        "head",
    ),
}
UNKNOWN_GROUP = "unknown"
INJURY_GROUPS = tuple(sorted([*INJURY_KEYWORDS, UNKNOWN_GROUP]))

# Maps each position group to its prefix in the profiles table and the roles that may follow that prefix.
POSITION_ROLES = {
    "Attack": (
        "Attack",
        ("Centre-Forward", "Left Winger", "Right Winger", "Second Striker"),
    ),
    "Midfield": (
        "Midfield",
        (
            "Attacking Midfield",
            "Central Midfield",
            "Defensive Midfield",
            "Left Midfield",
            "Right Midfield",
        ),
    ),
    "Defense": ("Defender", ("Centre-Back", "Left-Back", "Right-Back", "Sweeper")),
    "Goalkeeper": ("Goalkeeper", ()),
}

# Risk bands with their inclusive upper bounds in days; anything above the last bound is severe.
RISK_BANDS = {"No risk": 1, "Low": 7, "Medium": 21, "High": 60}
HIGHEST_RISK_BAND = "Severe"


@dataclass(frozen=True)
class StudyRules:
    """Row filters and time-based split boundaries for the study.

    Attributes:
        first_season, last_season: Inclusive range of season start years to keep.
        day_limit: Injury spells, group totals and season totals above this many days are dropped, never clipped.
        last_train_season, last_val_season: Last seasons of the train and validation splits; later seasons are test.
        injury_keywords: Keywords per injury group, matched in order.
        strict_dates: Fail on an unparseable date instead of treating it as missing.
    """

    first_season: int = 2000
    last_season: int = 2025
    day_limit: float = 365
    last_train_season: int = 2018
    last_val_season: int = 2021
    injury_keywords: dict[str, tuple[str, ...]] = field(
        default_factory=INJURY_KEYWORDS.copy
    )
    strict_dates: bool = False

    def __post_init__(self) -> None:
        if (
            self.first_season > self.last_season
            or self.last_train_season > self.last_val_season
        ):
            raise ValueError("season bounds must be in ascending order")
        if unsupported_groups := sorted(set(self.injury_keywords) - set(INJURY_GROUPS)):
            raise ValueError(
                f"the panel has no column for injury groups {unsupported_groups}"
            )


DEFAULT_RULES = StudyRules()
