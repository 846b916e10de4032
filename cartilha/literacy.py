"""Domain constants for the literacy programme: tables, columns, labels and thresholds."""

from dataclasses import dataclass

RATE = "taxa_alfabetizacao"
MEAN_SCORE = "media_portugues"
PARTICIPATION = "percentual_participacao"
LITERACY_LEVEL = "nivel_alfabetizacao"
FINAL_TARGET = "meta_alfabetizacao_2030"
GAP = "distancia_meta_2030"

# Column name prefixes: one column per proficiency level, and one per target year.
LEVEL_SHARES = "proporcao_aluno_nivel"
YEARLY_TARGETS = "meta_alfabetizacao"

# The two years compared in reports, and the range of target years.
BASE_YEAR = 2023
REPORT_YEAR = 2024
FIRST_TARGET_YEAR = 2024
FINAL_YEAR = 2030

# Maps source school network values to the labels used from the silver layer onwards.
NETWORK_LABELS = {
    "0": "Nao Identificada",
    "2": "Municipal",
    "3": "Estadual",
    "5": "Total",
    "Pública": "Publica",
}
MUNICIPAL_NETWORK = 2
STATE_NETWORK = 3
ALL_NETWORKS = 5
ALL_NETWORKS_LABEL = NETWORK_LABELS[str(ALL_NETWORKS)]

RATE_RANGE = (0.0, 100.0)
SCORE_RANGE = (500.0, 1000.0)

# A location is critical below this rate; a student is literate at or above this score.
CRITICAL_RATE = 40.0
LITERATE_SCORE = 743.0


@dataclass(frozen=True)
class Level:
    """An administrative level, with its results table, targets table and location ID column."""

    results: str
    targets: str
    place: str

    @property
    def key(self) -> tuple[str, str, str]:
        """The composite key that is expected to be unique in both tables."""
        return ("ano", self.place, "rede")

    @property
    def tables(self) -> tuple[str, str]:
        return (self.results, self.targets)


STATES = Level(results="uf", targets="meta_uf", place="sigla_uf")
MUNICIPALITIES = Level(
    results="municipio", targets="meta_municipio", place="id_municipio"
)
LEVELS = (STATES, MUNICIPALITIES)
BRONZE_TABLES = STATES.tables + MUNICIPALITIES.tables
