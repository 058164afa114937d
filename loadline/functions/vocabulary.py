"""Categorical values used by the parcel service. Matching against them is exact."""

# End-of-day survey answers for each question, ordered by ordinal code (0, 1, 2).
VOLUMES = ("적었다", "비슷했다", "많았다")
FATIGUES = ("전혀 아니다", "약간 그렇다", "매우 그렇다")
WORKLOAD_PREFERENCES = ("적게", "평소대로", "더 많이")
CONDITIONS = ("위험", "불안", "좋음")

VOLUME_LOWER, VOLUME_SIMILAR, VOLUME_HIGHER = VOLUMES
FATIGUE_NONE, FATIGUE_SOME, FATIGUE_SEVERE = FATIGUES
WISH_LESS, WISH_USUAL, WISH_MORE = WORKLOAD_PREFERENCES
CONDITION_DANGER, CONDITION_UNEASY, CONDITION_GOOD = CONDITIONS

QUESTIONS = {
    "finish1": VOLUMES,
    "finish2": FATIGUES,
    "finish3": WORKLOAD_PREFERENCES,
    "condition_status": CONDITIONS,
}

# Preferences that adjust capacity. Unlike the ordinal encoding, these include English aliases.
PREFERENCES_FOR_LESS = (WISH_LESS, "less")
PREFERENCES_FOR_MORE = (WISH_MORE, "more")

# Career levels recognized by the encoder, ordered by ordinal code (0, 1, 2).
CAREERS = ("beginner", "experienced", "expert")

# Maps each base capacity (parcels per day) to all aliases of its career level.
CAREERS_BY_BASE = {
    10: ("beginner", "초보자", "초보"),
    20: ("experienced", "경력자", "경력"),
    30: ("expert", "숙련자", "숙련"),
}
DEFAULT_BASE = 20

# District name suffix, and the fallback for addresses with no district.
DISTRICT_SUFFIX = "구"
OTHER_DISTRICT = "기타"
