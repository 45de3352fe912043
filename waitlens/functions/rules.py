"""Fixed labelling rules used by the analyses."""

from __future__ import annotations

# Operator used when the configuration names none.
DEFAULT_OPERATOR = "Independent"

# Brand rules applied in order to the lower-cased park name: (substring, brand).
BRAND_RULES = (("disney", "Disney"), ("universal", "Universal"), ("six flags", "Six Flags"))
DEFAULT_BRAND = "Otros"

# Name fragments of attractions that are not rides (photo spots, walk-throughs, ...).
NON_RIDE_KEYWORDS = ("selfie", "spot", "photo", "maze", "canoe", "village")

# Typical opening hours by continent, park-local, both ends inclusive:
# (continent, first hour, last hour); other continents use DEFAULT_HOURS.
TYPICAL_HOURS = (("North America", 9, 23), ("Europe", 9, 23), ("Oceania", 10, 18))
DEFAULT_HOURS = (9, 22)

# Statuses counted as an incident by the downtime reports.
INCIDENT_STATUSES = ("DOWN", "CLOSED")

OPERATING = "OPERATING"
DOWN = "DOWN"

# Placeholder shown when a park-day has no star ride.
NO_STAR = "—"

# Label of rows without an event once event names are normalised.
NO_EVENT_LABEL = "Sin evento"
