"""Column roles of a wide extract, and the header layouts that extracts are published in."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable
from dataclasses import dataclass

SOURCE_KEY = "key_value"
UNIT = "sec_ejec"
YEAR = "anio"
LABEL_SUFFIX = "_nombre"

# Budget execution stages: opening budget, modified budget, certified, annual commitment,
# monthly commitment, accrued and paid.
MEASURES = (
    "pia",
    "pim",
    "certificado",
    "comprometido_anual",
    "comprometido",
    "devengado",
    "girado",
)

# Tables with one row per year abbreviate the two commitment measures.
SHORT_MEASURE_NAMES = {"comprometido_anual": "comp_anual", "comprometido": "comp"}

# Prefix of every amount column in the historical layout.
HISTORY_PREFIX = "monto_"

# Composite key of a budget line in the raw and bronze layouts, respectively.
RAW_LINE_KEY = (SOURCE_KEY, UNIT, "meta", "fuente_financ", "especifica_det")
LINE_KEY = (SOURCE_KEY, UNIT, "meta", "fuente_financiamiento", "especifica_det")

# Levels of the expense classifier hierarchy, from expense group to expense line.
CLASSIFIER_LEVELS = (
    "generica",
    "subgenerica",
    "subgenerica_det",
    "especifica",
    "especifica_det",
)

# Code columns renamed between the raw and bronze layouts; their label columns are renamed to match.
RAW_TO_BRONZE_CODES = {
    "act_proy": "producto_proyecto",
    "componente": "actividad_accion_obra",
    "fuente_financ": "rubro",
    "fuente_financ_agregada": "fuente_financiamiento",
    "categ_gasto": "categoria_gasto",
}


def with_label_columns(*code_columns: str) -> tuple[str, ...]:
    """Return each code column name followed by the name of its label column."""
    return tuple(name for code in code_columns for name in (code, code + LABEL_SUFFIX))


_UNIT_COLUMNS = (
    *with_label_columns("nivel_gobierno", "sector", "pliego", "ejecutora"),
    UNIT,
    *with_label_columns(
        "departamento_ejecutora", "provincia_ejecutora", "distrito_ejecutora"
    ),
)
_FUNCTION_COLUMNS = with_label_columns(
    "funcion", "division_funcional", "grupo_funcional"
)
_CLASSIFIER_COLUMNS = ("tipo_transaccion", *with_label_columns(*CLASSIFIER_LEVELS))

# Header of the raw layout, with amount columns ordered by year.
RAW_COLUMNS = (
    SOURCE_KEY,
    *_UNIT_COLUMNS,
    *with_label_columns("programa_ppto", "tipo_act_proy", "act_proy", "componente"),
    *_FUNCTION_COLUMNS,
    "meta",
    "finalidad",
    "meta_nombre",
    *with_label_columns(
        "departamento_meta",
        "fuente_financ",
        "fuente_financ_agregada",
        "tipo_recurso",
        "categ_gasto",
    ),
    *_CLASSIFIER_COLUMNS,
    *(f"{measure}_{year}" for year in range(2022, 2026) for measure in MEASURES),
)

# Columns of a complete extract in the bronze layout, with amount columns sorted by name.
BRONZE_COLUMNS = (
    SOURCE_KEY,
    *_UNIT_COLUMNS,
    *with_label_columns(
        "programa_ppto", "tipo_act_proy", "producto_proyecto", "actividad_accion_obra"
    ),
    *_FUNCTION_COLUMNS,
    *with_label_columns(
        "meta",
        "departamento_meta",
        "fuente_financiamiento",
        "rubro",
        "tipo_recurso",
        "categoria_gasto",
    ),
    *_CLASSIFIER_COLUMNS,
    *sorted(f"{measure}_{year}" for year in range(2022, 2027) for measure in MEASURES),
)

_AMOUNT_COLUMN_PATTERN = re.compile(r"(.*)_([0-9]{4})", re.DOTALL)


@dataclass(frozen=True)
class AmountColumn:
    """A column that holds one measure for one fiscal year."""

    name: str
    measure: str
    year: int


@dataclass(frozen=True)
class Layout:
    """The columns of a wide table, split into descriptive and amount columns."""

    descriptive: tuple[str, ...]
    amounts: tuple[AmountColumn, ...]

    @classmethod
    def of(cls, columns: Iterable[str], prefix: str = "") -> Layout:
        """Infer the layout from column names, treating those ending in ``_YYYY`` as amounts.

        ``prefix`` is stripped from the measure names.
        """
        descriptive, amounts = [], []
        for name in columns:
            if match := _AMOUNT_COLUMN_PATTERN.fullmatch(name):
                amounts.append(
                    AmountColumn(name, match[1].removeprefix(prefix), int(match[2]))
                )
            else:
                descriptive.append(name)
        return cls(tuple(descriptive), tuple(amounts))

    @property
    def labels(self) -> list[str]:
        """The columns that hold human-readable labels for codes."""
        return [
            name for name in self.descriptive if name.lower().endswith(LABEL_SUFFIX)
        ]

    @property
    def codes(self) -> list[str]:
        """The descriptive columns that are not labels, including keys."""
        return [
            name for name in self.descriptive if not name.lower().endswith(LABEL_SUFFIX)
        ]

    @property
    def years(self) -> list[int]:
        """The fiscal years that have an amount column, in ascending order."""
        return sorted({column.year for column in self.amounts})

    @property
    def amount_names(self) -> list[str]:
        """The names of the amount columns, in table order."""
        return [column.name for column in self.amounts]

    def only(
        self, measures: Collection[str], years: Collection[int] | None = None
    ) -> Layout:
        """Return a copy with the amount columns filtered by measure and, optionally, by year."""
        selected_amounts = (
            c
            for c in self.amounts
            if c.measure in measures and (years is None or c.year in years)
        )
        return Layout(self.descriptive, tuple(selected_amounts))
