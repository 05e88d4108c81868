"""Column layouts of the raw inputs and of the tables the jobs produce."""

from __future__ import annotations

from pyspark.sql import types as T

CASE_DOUBLE_COLUMNS = (
    "total_cases", "new_cases", "total_deaths", "new_deaths", "reproduction_rate",
    "new_tests", "positive_rate", "hosp_patients", "icu_patients", "stringency_index",
    "population",
)

# Daily case reports as read: one row per published report.
CASE_REPORTS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("iso_code", T.StringType()),
    T.StructField("continent", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("total_cases", T.DoubleType()),
    T.StructField("new_cases", T.DoubleType()),
    T.StructField("total_deaths", T.DoubleType()),
    T.StructField("new_deaths", T.DoubleType()),
    T.StructField("reproduction_rate", T.DoubleType()),
    T.StructField("new_tests", T.DoubleType()),
    T.StructField("positive_rate", T.DoubleType()),
    T.StructField("tests_units", T.StringType()),
    T.StructField("hosp_patients", T.DoubleType()),
    T.StructField("icu_patients", T.DoubleType()),
    T.StructField("stringency_index", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

# The same reports as they land from upstream: date still text.
CASE_REPORTS_RAW = T.StructType([
    T.StructField(f.name, T.StringType() if f.name == "date" else f.dataType)
    for f in CASE_REPORTS.fields
])

SILVER_CASES = T.StructType(CASE_REPORTS.fields + [T.StructField("year", T.IntegerType())])

VACCINATION_COUNT_COLUMNS = (
    "total_vaccinations", "people_vaccinated", "people_fully_vaccinated",
    "daily_vaccinations_raw", "daily_vaccinations", "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred",
    "daily_vaccinations_per_million",
)
VACCINATION_CUMULATIVE_COLUMNS = ("total_vaccinations", "people_vaccinated", "people_fully_vaccinated")
VACCINATION_DAILY_COLUMNS = ("daily_vaccinations_raw", "daily_vaccinations")
VACCINATION_SOURCE_COLUMNS = (
    "source_name", "source_website", "total_vaccinations_per_hundred",
    "people_vaccinated_per_hundred", "people_fully_vaccinated_per_hundred",
    "daily_vaccinations_per_million",
)

# Vaccination lines as landed from CSV: every column but the line number is text.
VACCINATION_TEXT_COLUMNS = (
    "country", "iso_code", "date", *VACCINATION_COUNT_COLUMNS, "vaccines",
    "source_name", "source_website",
)
VACCINATION_REPORTS_TEXT = T.StructType(
    [T.StructField("line_id", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in VACCINATION_TEXT_COLUMNS]
)

# Vaccination lines after token mapping and typing.
VACCINATION_REPORTS = T.StructType(
    [T.StructField("line_id", T.LongType()),
     T.StructField("country", T.StringType()),
     T.StructField("iso_code", T.StringType()),
     T.StructField("date", T.DateType())]
    + [T.StructField(c, T.DoubleType()) for c in VACCINATION_COUNT_COLUMNS]
    + [T.StructField("vaccines", T.StringType()),
       T.StructField("source_name", T.StringType()),
       T.StructField("source_website", T.StringType())]
)

SILVER_VACCINATION = T.StructType(
    [f for f in VACCINATION_REPORTS.fields if f.name not in VACCINATION_SOURCE_COLUMNS]
    + [T.StructField("year", T.IntegerType()), T.StructField("num_vaccine_types", T.IntegerType())]
)

INDICATOR_FEED = T.StructType([
    T.StructField("response_id", T.LongType()),
    T.StructField("indicator_code", T.StringType()),
    T.StructField("request_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("body", T.StringType()),
])

# Fields of one record of the indicator feed's `value` array, in feed order.
INDICATOR_RECORD_FIELDS = (
    ("Id", "bigint"), ("IndicatorCode", "string"), ("SpatialDimType", "string"),
    ("SpatialDim", "string"), ("ParentLocationCode", "string"), ("ParentLocation", "string"),
    ("TimeDimType", "string"), ("TimeDim", "int"), ("Dim1Type", "string"), ("Dim1", "string"),
    ("Dim2Type", "string"), ("Dim2", "string"), ("Dim3Type", "string"), ("Dim3", "string"),
    ("DataSourceDimType", "string"), ("DataSourceDim", "string"), ("Value", "string"),
    ("NumericValue", "double"), ("Low", "double"), ("High", "double"), ("Comments", "string"),
    ("Date", "string"), ("TimeDimensionValue", "string"), ("TimeDimensionBegin", "string"),
    ("TimeDimensionEnd", "string"),
)

SILVER_LIFE_EXPECTANCY = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("life_expectancy", T.DoubleType()),
])

CASES_YEARLY_COLUMNS = (
    "iso_code", "year", "location", "total_cases_year", "total_deaths_year",
    "max_stringency_index", "population",
)
VACCINATION_YEARLY_COLUMNS = (
    "max_total_vaccinations", "max_people_vaccinated", "max_people_fully_vaccinated",
    "total_daily_vaccinations", "num_vaccine_types",
)
GOLD_COLUMNS = (
    *CASES_YEARLY_COLUMNS, "life_expectancy", *VACCINATION_YEARLY_COLUMNS,
    "death_rate_per_100k", "vaccination_rate",
)
GOLD_KEY = ("iso_code", "year", "location")

GOLD = T.StructType([
    T.StructField("iso_code", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("location", T.StringType()),
    T.StructField("total_cases_year", T.DoubleType()),
    T.StructField("total_deaths_year", T.DoubleType()),
    T.StructField("max_stringency_index", T.DoubleType()),
    T.StructField("population", T.DoubleType()),
    T.StructField("life_expectancy", T.DoubleType()),
    T.StructField("max_total_vaccinations", T.DoubleType()),
    T.StructField("max_people_vaccinated", T.DoubleType()),
    T.StructField("max_people_fully_vaccinated", T.DoubleType()),
    T.StructField("total_daily_vaccinations", T.DoubleType()),
    T.StructField("num_vaccine_types", T.IntegerType()),
    T.StructField("death_rate_per_100k", T.DoubleType()),
    T.StructField("vaccination_rate", T.DoubleType()),
])

QUALITY_METRICS = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("section", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("value_num", T.DoubleType()),
    T.StructField("value_text", T.StringType()),
])

CASES_YEARLY = T.StructType([f for f in GOLD.fields if f.name in CASES_YEARLY_COLUMNS])
