"""Place-text rules: the country suffix and the ordered keyword classifiers.

Every classifier is an ordered list of (label, keywords). A place gets the label of the first rule
with a keyword it contains, ignoring case but not accents; no match gives 'Other'. The rule sets
below are the fixed ones the catalog questions use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"

Rules = list[tuple[str, list[str]]]

# Continent rule sets: six continents, and five without Antarctica.
CONTINENT6: Rules = [
    ("Asia", ["Asia"]),
    ("Europe", ["Europe"]),
    ("Africa", ["Africa"]),
    ("America", ["America"]),
    ("Australia", ["Australia"]),
    ("Antarctica", ["Antarctica"]),
]
CONTINENT5: Rules = CONTINENT6[:5]

# Country rule sets: seven countries with USA last, seven with USA before China and India,
# and five countries.
COUNTRY7A: Rules = [
    ("Japan", ["Japan"]),
    ("Indonesia", ["Indonesia"]),
    ("Chile", ["Chile"]),
    ("Mexico", ["Mexico"]),
    ("China", ["China"]),
    ("India", ["India"]),
    ("USA", ["USA", "United States"]),
]
COUNTRY7B: Rules = [
    ("Japan", ["Japan"]),
    ("Indonesia", ["Indonesia"]),
    ("Chile", ["Chile"]),
    ("Mexico", ["Mexico"]),
    ("USA", ["USA", "United States"]),
    ("China", ["China"]),
    ("India", ["India"]),
]
COUNTRY5: Rules = [
    ("Japan", ["Japan"]),
    ("Indonesia", ["Indonesia"]),
    ("Chile", ["Chile"]),
    ("Mexico", ["Mexico"]),
    ("USA", ["USA", "United States"]),
]

# Seismic-belt rule sets: a wide one with the belt names as keywords, and a narrow one without.
BELT_WIDE: Rules = [
    ("Pacific Ring of Fire", ["Ring of Fire", "Japan", "Indonesia", "Chile"]),
    ("Himalayan Belt", ["Himalaya", "India", "Nepal"]),
    ("Mediterranean Belt", ["Mediterranean", "Turkey", "Italy"]),
]
BELT_NARROW: Rules = [
    ("Pacific Ring of Fire", ["Japan", "Indonesia", "Chile"]),
    ("Himalayan Belt", ["India", "Nepal"]),
    ("Mediterranean Belt", ["Turkey", "Italy"]),
]

RULE_SETS: dict[str, Rules] = {
    "continent6": CONTINENT6,
    "continent5": CONTINENT5,
    "country7a": COUNTRY7A,
    "country7b": COUNTRY7B,
    "country5": COUNTRY5,
    "belt_wide": BELT_WIDE,
    "belt_narrow": BELT_NARROW,
}

# Text after the last comma of a place, without leading white space (any Unicode white space).
COUNTRY_PATTERN = r"(?U),\s*([^,]+)$"


def extract_country(place: Column | str) -> Column:
    """The text after the last comma of `place`, or null when there is none."""
    place = F.col(place) if isinstance(place, str) else place
    return F.nullif(F.regexp_extract(place, COUNTRY_PATTERN, 1), F.lit(""))


def classify(place: Column | str, rules: Rules) -> Column:
    """Label of the first rule whose keyword `place` contains, ignoring case; else 'Other'."""
    place = F.col(place) if isinstance(place, str) else place
    lowered = F.lower(place)
    expr = None
    for label, keywords in rules:
        cond = None
        for kw in keywords:
            hit = lowered.contains(kw.lower())
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.otherwise(OTHER)


def classify_sql(place: str, rules: Rules) -> str:
    """The same classifier as a SQL CASE expression (for engines that take SQL text)."""
    parts = []
    for label, keywords in rules:
        cond = " OR ".join(f"contains(lower({place}), '{kw.lower()}')" for kw in keywords)
        parts.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(parts) + f" ELSE '{OTHER}' END"
