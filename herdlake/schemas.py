"""Schema definitions for the five raw sheets and the nine star schema tables."""

from __future__ import annotations

from dataclasses import dataclass

# A row's position in file order: unique within its sheet, non-null and not necessarily consecutive.
ROW_NO = "row_no"

# Literal values used in the source exports.
FOOTER_PREFIX = "Created:"
COUNTRY_GROUP = "COUNTRIES"
WUENIC = "WUENIC"
ADMIN = "ADMIN"
OFFICIAL = "OFFICIAL"

# Numeric sheet columns. All other columns, including the year, are read as strings.
NUMBER_COLUMNS = (
    "target_number",
    "doses",
    "coverage",
    "incidence_rate",
    "cases",
    "schedulerounds",
)


@dataclass(frozen=True)
class Sheet:
    """Schema of one kind of raw export.

    Sheets with a ``measure`` contain both country rows and regional or global rollups,
    distinguished by ``geo_group``. The others contain only country rows, with a region column.
    """

    kind: str
    columns: tuple[str, ...]
    item: str
    measure: str | None = None

    @property
    def table_name(self) -> str:
        return f"raw_{self.kind}"

    @property
    def code(self) -> str:
        """The column that identifies the country."""
        return "code" if self.measure else "iso_3_code"

    @property
    def marker(self) -> str:
        """The column that distinguishes country rows from footers and rollups."""
        return "geo_group" if self.measure else "iso_3_code"

    @property
    def columns_ddl(self) -> str:
        return ", ".join(
            f"{name} {'double' if name in NUMBER_COLUMNS else 'string'}"
            for name in self.columns
        )

    @property
    def ddl(self) -> str:
        return f"{ROW_NO} bigint, {self.columns_ddl}"


_AREA_YEAR = ("geo_group", "code", "name", "year")
_COUNTRY_YEAR = ("iso_3_code", "countryname", "who_region", "year")

COVERAGE = Sheet(
    "coverage",
    (
        *_AREA_YEAR,
        "antigen",
        "antigen_description",
        "coverage_category",
        "coverage_category_description",
        "target_number",
        "doses",
        "coverage",
    ),
    item="antigen",
    measure="coverage",
)
INCIDENCE = Sheet(
    "incidence",
    (*_AREA_YEAR, "disease", "disease_description", "denominator", "incidence_rate"),
    item="disease",
    measure="incidence_rate",
)
CASES = Sheet(
    "cases",
    (*_AREA_YEAR, "disease", "disease_description", "cases"),
    item="disease",
    measure="cases",
)
INTRODUCTION = Sheet(
    "introduction", (*_COUNTRY_YEAR, "description", "intro"), item="description"
)
SCHEDULE = Sheet(
    "schedule",
    (
        *_COUNTRY_YEAR,
        "vaccinecode",
        "vaccine_description",
        "schedulerounds",
        "targetpop",
        "targetpop_description",
        "geoarea",
        "ageadministered",
        "sourcecomment",
    ),
    item="vaccinecode",
)

MEASURE_SHEETS = (COVERAGE, INCIDENCE, CASES)
PROGRAMME_SHEETS = (INTRODUCTION, SCHEDULE)
SHEETS = MEASURE_SHEETS + PROGRAMME_SHEETS

WORKBOOKS_TABLE = "raw_workbooks"
WORKBOOKS_DDL = "file_id bigint, file_path string, sheet_kind string, content binary"
UPDATES_TABLE = "coverage_updates"
UPDATES_DDL = f"update_id bigint, released_at timestamp, {COVERAGE.columns_ddl}"


@dataclass(frozen=True)
class Field:
    """A column in a star schema table."""

    name: str
    type: str = "string"
    required: bool = False
    renamed_from: str | None = None

    @property
    def source(self) -> str:
        """The name of the source column in the raw sheet."""
        return self.renamed_from or self.name


@dataclass(frozen=True)
class Table:
    """A star schema table. The first field is the primary key; fact tables have a ``sheet``."""

    name: str
    fields: tuple[Field, ...]
    sheet: Sheet | None = None

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> tuple[Field, ...]:
        """All fields except the primary key."""
        return self.fields[1:]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def required(self) -> list[str]:
        return [self.key, *(field.name for field in self.attributes if field.required)]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        if name not in self.columns:
            raise KeyError(f"{self.name} has no column {name!r}")
        return self.fields[self.columns.index(name)]


def _code_dimension(entity: str) -> Table:
    fields = (Field(f"{entity}_code"), Field(f"{entity}_description", required=True))
    return Table(f"dim_{entity}", fields)


def _fact(
    name: str, key: str, sheet: Sheet, item_column: str, *extra_fields: Field
) -> Table:
    fields = (
        Field(key, "bigint"),
        Field("country_code", required=True, renamed_from=sheet.code),
        Field("year", "int", required=True),
        Field(item_column, required=True, renamed_from=sheet.item),
        *extra_fields,
    )
    return Table(name, fields, sheet)


DIM_COUNTRY = Table(
    "dim_country",
    (Field("country_code"), Field("country_name", required=True), Field("who_region")),
)
DIM_ANTIGEN = _code_dimension("antigen")
DIM_DISEASE = _code_dimension("disease")
DIM_VACCINE = _code_dimension("vaccine")

FACT_COVERAGE = _fact(
    "fact_coverage",
    "coverage_id",
    COVERAGE,
    "antigen_code",
    Field("coverage_category"),
    Field("coverage_category_description"),
    Field("target_number", "bigint"),
    Field("doses", "bigint"),
    Field("coverage", "double"),
)
FACT_INCIDENCE = _fact(
    "fact_incidence",
    "incidence_id",
    INCIDENCE,
    "disease_code",
    Field("denominator"),
    Field("incidence_rate", "double"),
)
FACT_CASES = _fact(
    "fact_reported_cases", "case_id", CASES, "disease_code", Field("cases", "bigint")
)
FACT_INTRODUCTION = _fact(
    "fact_vaccine_introduction",
    "intro_id",
    INTRODUCTION,
    "vaccine_description",
    Field("introduced", renamed_from="intro"),
)
FACT_SCHEDULE = _fact(
    "fact_vaccine_schedule",
    "schedule_id",
    SCHEDULE,
    "vaccine_code",
    Field("schedule_rounds", "double", renamed_from="schedulerounds"),
    Field("target_pop", renamed_from="targetpop"),
    Field("target_pop_description", renamed_from="targetpop_description"),
    Field("geoarea"),
    Field("age_administered", renamed_from="ageadministered"),
    Field("source_comment", renamed_from="sourcecomment"),
)

CODE_DIMENSIONS = (DIM_ANTIGEN, DIM_DISEASE, DIM_VACCINE)
DIMENSIONS = (DIM_COUNTRY, *CODE_DIMENSIONS)
MEASURE_FACTS = (FACT_COVERAGE, FACT_INCIDENCE, FACT_CASES)
FACTS = (*MEASURE_FACTS, FACT_INTRODUCTION, FACT_SCHEDULE)
STAR_TABLES = DIMENSIONS + FACTS
# The column that identifies the antigen or disease being measured.
ITEM_COLUMNS = {
    FACT_COVERAGE: "antigen_code",
    FACT_INCIDENCE: "disease_code",
    FACT_CASES: "disease_code",
}

# A fact table references every dimension whose primary key is among its columns.
FOREIGN_KEYS = tuple(
    (fact, dimension)
    for fact in FACTS
    for dimension in DIMENSIONS
    if dimension.key in fact.columns
)

COUNTRY_YEAR = ["country_code", "year"]
# Coverage figures are expected to be unique on these columns.
COVERAGE_GRAIN = [*COUNTRY_YEAR, "antigen_code", "coverage_category"]
