"""Default site addresses, page keys and report settings.

Page addresses are built from a deal's city, county and state code.  ``{city-}``
and ``{city+}`` mean the city with each space replaced by ``-`` or ``+`` (the
same for ``county``); ``{ST}`` is the state code as written.  Case is kept and
nothing else is escaped.  Change these to point the jobs at other hosts.
"""

# Request addresses of the demographics sections, by report column.
URL_PATTERNS = {
    "city_population_url": "https://popcount.example/us-cities/{city-}-{ST}-population",
    "county_population_url": "https://popcount.example/us-counties/{ST}/{county-}-county-population",
    "city_census_url": "https://census2k.example/city/{ST}/{city+}",
    "county_census_url": "https://census2k.example/county/{ST}/{county+}",
    "employment_url": "https://areascore.example/{city+}-{ST}/employment/",
    "crime_url": "https://areascore.example/{city+}-{ST}/crime/",
    "facts_url": "https://quickstat.example/quickfacts/fact/table/US,{ST}/",
}

# Fixed pages read by every run.
STATE_CODES_URL = "https://postalref.example/state-abbreviations"
SERIES_STATES_URL = "https://econseries.example/region/states"

# Form inputs of a request key are joined with a tab.
KEY_SEP = "\t"

# Population years the report shows; 2000 always comes from the census page.
CITY_YEARS = (2010, 2018, 2019)
COUNTY_YEARS = (1990, 2010, 2018, 2019)
CENSUS_YEAR = 2000
REPORT_YEARS = (1990, 2000, 2010, 2018, 2019)

# Table lookups: page kind -> (row labels, value columns).
TABLE_LOOKUPS = {
    "zip_economy": (("Household Income", "Family Median Income"), (1,)),
    "zip_housing": (("Home Appr. Last 12 months", "Vacant For Rent"), (1,)),
    "employment": (("Unemployment rate",), (1, 2, 3)),
}

# Overview card paragraphs: field -> (card, paragraph), both from 0.
OVERVIEW_POSITIONS = {
    "population": (0, 1),
    "population_growth": (0, 2),
    "unemployment": (0, 4),
    "home_price": (1, 3),
    "median_age": (2, 1),
}

# Rent chart labels after cleaning, by report column.
RENT_LABELS = {
    "rent_1br": "1 Bedroom Home or Apart",
    "rent_2br": "2 Bedroom Home or Apart",
    "rent_3br": "3 Bedroom Home or Apart",
}

# Series title that names the county unemployment series (compared lower-cased).
UNEMPLOYMENT_SERIES_TERM = "unemployment rate"

# Quick-facts label of the national column.
NATION_LABEL = "United States"

# Sheets written by the workbook jobs.
INTAKE_SHEET = "01. Initial Deal Review"
DEMOGRAPHICS_SHEET = "02. Demographics"
VENDOR_SHEET = "DEMO"
PLACES_SHEET = "output"

# Intake cells (row, column) of the deal's address.
INTAKE_CELLS = {"city": (9, 3), "state_code": (10, 3), "zip": (11, 3), "county": (12, 3)}

# Vendor sheet columns: name, phone, and the hyperlink cell.
VENDOR_NAME_COL, VENDOR_PHONE_COL, VENDOR_LINK_COL = 2, 5, 12

# Comparables workbooks: the distance cell and the map link cell of each row.
COMP_DISTANCE_COL, COMP_LINK_COL = 13, 15

# Vendor detail paragraph that precedes a phone number.
PHONE_LABEL = "Phone number"
