"""Text answers: weather JSON, treatment keywords, diagnosis term lists."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

WEATHER_SCHEMA = "array<struct<main:string,description:string>>"

# Self-treatment categories and their keywords from the study's coding
# sheet, in reporting order.  A category hits when any keyword occurs as a
# substring of the lower-cased answer.
TREATMENT_KEYWORDS: list[tuple[str, list[str]]] = [
    ("Pain Medication/Antipyretics", [
        "ibuprofen", "paracetamol", "dafalgan", "painkiller", "headache tablet", "acetaminophen",
        "entzündungshemmende schmerzmittel", "antipyretic", "temperature",
        "fieber and headache treated with regular prescription free medication",
    ]),
    ("Antibiotics", [
        "antibiotic", "antibiotika", "azithromycin", "metronidazole", "streptoquin", "antinal",
        "antibiotischen teopfen", "metronidazol",
    ]),
    ("Antidiarrheal", ["imodium", "loperamide", "diarrhea", "antidiarrheal", "immodium", "kohletabletten", "loperamid"]),
    ("Electrolytes/Hydration", [
        "electrolyte", "hydration", "rehydration", "fluid", "iso-brausetabletten", "elektrolyten", "elektrolytpulver",
    ]),
    ("Topical Treatments", [
        "fenistil", "cream", "ointment", "fungizyd", "sun lotion", "topical", "after sun", "vaseline",
        "topische therapie",
    ]),
    ("Nasal/Throat Sprays", [
        "nasal spray", "throat spray", "xylometazolin", "decongestant", "lozenges", "nasenspray", "nose spray",
        "lutschtabletten", "hustensaft", "hustensirup", "halswehtabletten",
    ]),
    ("Antihistamines", ["antihistamine", "cetirizine", "allergy", "itch", "fenistil", "antihistamin"]),
    ("Natural Remedies", ["herbal", "tea", "rest", "natural", "warm", "home remedy", "thymian öl", "vitamin d und c", "zink"]),
    ("Other", ["bioflorin", "over the counter", "motilium", "primperan", "lactoferment", "symbicort"]),
]

# Diagnosis answers (several languages, app prompts) to study terms.
# Terms not listed are kept as typed.
DIAGNOSIS_TERMS = {
    "SARS-COV-2 (Covid)": "COVID-19",
    "Campylobacter": "Campylobacter Infection",
    "Amöbeninfektion": "Amoebiasis",
    "Amöben": "Amoebiasis",
    "Borreliose (Lyme-Borreliose)": "Lyme Disease",
    "Ihre Diagnose oder wählen Sie unten": "Unknown Diagnosis",
    "Giardia": "Giardiasis",
    "atemwegsinfekt (mit Antibiotikum behandelt)": "Respiratory Infection",
    "Infektion am Fusszeh nach OP in Vietnam. Pseudomonas und Acytenobacter baumanii":
        "Foot Infection (Pseudomonas & Acinetobacter)",
    "Uw diagnose of kies hieronder": "Unknown Diagnosis",
    "Influenza (De griep)": "Influenza",
    "gastroenteritis": "Gastroenteritis",
    "post Cold virus bronchospasm": "Post-Cold Bronchospasm",
    "Lungenentzündung": "Pneumonia",
    "Tungiasis": "Tungiasis",
}
UNKNOWN_DIAGNOSIS = "Unknown Diagnosis"

# Diagnosis answer columns of the follow-up export, in the order they are joined.
DIAGNOSIS_COLUMNS = [
    f"survey_diagnosed_infection_medical_diagnosis_{s}"
    for s in ("1", "3", "0", "1_1", "2", "3_1", "4", "5", "6", "7", "8")
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def json_first(c: Column | str) -> tuple[Column, Column]:
    """(main, description) of the first object of a JSON array, lower-cased.

    A missing field gives ''.  Objects, empty arrays, invalid text and nulls
    give (null, null): the text must be a JSON array after trimming.
    """
    text = F.trim(_col(c))
    parsed = F.when(text.startswith("["), F.from_json(text, WEATHER_SCHEMA))
    first = F.get(parsed, 0)
    main = F.when(first.isNotNull(), F.lower(F.coalesce(first["main"], F.lit(""))))
    description = F.when(first.isNotNull(), F.lower(F.coalesce(first["description"], F.lit(""))))
    return main, description


def tag_keywords(c: Column | str, rules: Sequence[tuple[str, Sequence[str]]] = TREATMENT_KEYWORDS,
                 none_label: str = "None", sep: str = ", ") -> Column:
    """Multi-label keyword tagging in fixed category order.

    Null text or text without any keyword gives ``none_label``.
    """
    text = F.lower(_col(c))
    hits = []
    for label, words in rules:
        cond = None
        for w in words:
            contains = text.contains(F.lit(w))
            cond = contains if cond is None else (cond | contains)
        hits.append(F.when(cond, F.lit(label)))
    joined = F.concat_ws(sep, *hits)
    return F.when(joined == "", F.lit(none_label)).otherwise(joined)


def concat_present(cols: Sequence[Column | str], sep: str = ", ") -> Column:
    """Join the non-null values of several columns; null when all are null."""
    joined = F.concat_ws(sep, *[_col(c) for c in cols])
    present = None
    for c in cols:
        p = _col(c).isNotNull()
        present = p if present is None else (present | p)
    return F.when(present, joined)


def normalize_terms(c: Column | str, mapping: Mapping[str, str] = DIAGNOSIS_TERMS,
                    unknown: str = UNKNOWN_DIAGNOSIS, sep: str = ", ") -> Column:
    """Normalise a comma-separated term list.

    Split at commas, trim each term, delete 'TRUE:' (after trimming, so
    'TRUE: X' keeps its blank), map known terms, drop ``unknown`` unless it
    is the only distinct term, keep distinct terms sorted by code point and
    join them.  Null text gives null.
    """
    keys = list(mapping.keys())
    lookup = F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(mapping[k]))])
    parts = F.split(_col(c), ",")
    cleaned = F.transform(parts, lambda t: F.replace(F.trim(t), F.lit("TRUE:"), F.lit("")))
    mapped = F.transform(cleaned, lambda t: F.coalesce(F.try_element_at(lookup, t), t))
    distinct = F.array_distinct(mapped)
    kept = F.when(F.size(distinct) == 1, distinct).otherwise(
        F.filter(distinct, lambda t: t != F.lit(unknown)))
    out = F.array_join(F.array_sort(kept), sep)
    return F.when(_col(c).isNotNull(), F.when(out != "", out))
