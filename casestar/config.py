"""Fixed vocabularies of the report feeds: header layouts, field names and rules."""

from __future__ import annotations

# The five header layouts the daily report feeds have used, as comma-separated
# field lists.  A file's header (after removing a byte-order mark and a trailing
# carriage return) must equal one of these exactly to be readable.
LAYOUTS: dict[str, str] = {
    "L1": "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered",
    "L3": "Province/State,Country/Region,Last Update,Confirmed,Deaths,Recovered,Latitude,Longitude",
    "L2": "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key",
    "L4": "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incidence_Rate,Case-Fatality_Ratio",
    "L5": "FIPS,Admin2,Province_State,Country_Region,Last_Update,Lat,Long_,Confirmed,Deaths,Recovered,Active,Combined_Key,Incident_Rate,Case_Fatality_Ratio",
}

# Source header name -> harmonized column name.
HEADER_NAMES: dict[str, str] = {
    "FIPS": "fips",
    "Admin2": "admin2",
    "Province_State": "province_state",
    "Province/State": "province_state",
    "Country_Region": "country_region",
    "Country/Region": "country_region",
    "Last_Update": "last_update",
    "Last Update": "last_update",
    "Lat": "latitude",
    "Latitude": "latitude",
    "Long_": "longitude",
    "Longitude": "longitude",
    "Confirmed": "confirmed",
    "Deaths": "deaths",
    "Recovered": "recovered",
    "Active": "active",
    "Combined_Key": "source_key",
    "Incidence_Rate": "incidence_rate",
    "Incident_Rate": "incidence_rate",
    "Case-Fatality_Ratio": "source_fatality_ratio",
    "Case_Fatality_Ratio": "source_fatality_ratio",
}

# Harmonized columns of a report line, in output order, with their Spark types.
HARMONIZED_COLUMNS: list[tuple[str, str]] = [
    ("fips", "string"),
    ("admin2", "string"),
    ("province_state", "string"),
    ("country_region", "string"),
    ("last_update", "string"),
    ("latitude", "double"),
    ("longitude", "double"),
    ("confirmed", "bigint"),
    ("deaths", "bigint"),
    ("recovered", "bigint"),
    ("active", "bigint"),
    ("source_key", "string"),
    ("incidence_rate", "double"),
    ("source_fatality_ratio", "double"),
]

# The widest layout, in field order; the single-schema positional read applies
# these names to every line whatever its file's own header says.
POSITIONAL_NAMES: list[str] = [
    "fips", "admin2", "province_state", "country_region", "last_update", "lat",
    "long_", "confirmed", "deaths", "recovered", "active", "combined_key",
    "incidence_rate", "case_fatality_ratio",
]

# Country spelling rules: a case-sensitive substring match replaces the whole
# value with the canonical name; the first matching rule wins.
COUNTRY_RULES: list[tuple[str, str]] = [
    ("China", "China"),
    ("Republic of Korea", "Korea, South"),
    ("Cote d'Ivoir", "Cote d Ivoir"),
    ("Taiwan*", "Taiwan"),
]

# Update-time formats tried in this order; the first whole-text match wins.
# Each comes with the shape of text it can parse, checked first so that text
# of another shape skips the parser (a failed parse is costly).
UPDATE_TIME_FORMATS: list[tuple[str, str]] = [
    ("yyyy-MM-dd HH:mm:ss", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
    ("yyyy-MM-dd'T'HH:mm:ss", r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\z"),
    ("yyyy-MM-dd HH:mm", r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}\z"),
    ("yyyy-MM-dd", r"^\d{4}-\d{2}-\d{2}\z"),
    ("M/d/yyyy H:mm:ss", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}:\d{2}\z"),
    ("M/d/yyyy H:mm", r"^\d{1,2}/\d{1,2}/\d{4} \d{1,2}:\d{2}\z"),
    ("M/d/yy H:mm", r"^\d{1,2}/\d{1,2}/\d{2} \d{1,2}:\d{2}\z"),
]

# The header line an error page leaves in place of a report.
ERROR_PAGE_HEADER = "404: Not Found"

MEASURES = ("confirmed", "deaths", "recovered")
