"""Constants that tie the jobs to one study group.

Everything specific to the oak survey lives in one object so the same jobs can
serve another genus or another export by passing a different profile.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TaxonProfile:
    # Higher taxonomy stamped on every occurrence row.
    phylum: str = "Tracheophyta"
    clase: str = "Magnoliopsida"
    orden: str = "Fagales"
    familia: str = "Fagaceae"
    genus: str = "Quercus"
    # Short genus prefix for chart labels ("Q. rugosa") and folder names ("Q.rugosa").
    genus_abbrev: str = "Q."
    common_name: str = "Encino"
    # Conservation status under the Mexican norm, used when a branch does not join it.
    default_nom_status: str = "Ausente"
    # Source name and record type of the citizen-science branch.
    citizen_source: str = "Naturalista"
    citizen_record_type: str = "HUMAN_OBSERVATION"
    literature_record_type: str = "REFERENCIA_BIBLIOGRAFICA"
    # Field survey constants.
    field_source: str = "COPANABIS"
    field_record_type: str = "Ejemplar"
    # Herbarium filter value.
    specimen_basis: str = "PRESERVED_SPECIMEN"
    # Citation sentence of a citizen observation: prefix, date, middle, url, suffix.
    citation_prefix: str = "Observaciones de Quercus de Guanajuato, México observada en"
    citation_middle: str = "Exportada de"
    citation_suffix: str = "en 2024-04-26"
    # Epithet respellings applied before taxonomy lookups: (regex, replacement).
    respellings: tuple[tuple[str, str], ...] = field(
        default_factory=lambda: (("eduardii$", "eduardi"),)
    )


OAK_PROFILE = TaxonProfile()
