"""Answer codes of the questionnaire app and their labels.

Every map here is a small literal; ``recode`` turns it into one
``CASE`` expression that stays inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gender codes of the registration form.
GENDER = {0: "Male", 1: "Female", 2: "Other"}

# Smoking codes of the registration form.
SMOKING = {0: "Not smoking", 1: "Daily", 2: "Weekly", 3: "Monthly", 4: "Former smoker"}

# Coded travel purposes 0-3.
PURPOSE_CODES = {
    "0": "Leisure/tourist travellers",
    "1": "Business/corporate travellers",
    "2": "Visiting friends and relatives (VFR)",
    "3": "Mass gathering events (Hajj, Olympics, World Cup)",
}

# Free-text purposes ("4: ..." other, "5: ..." second other field) as typed
# in the app, grouped by the study's coding sheet.  The groups are tried in
# this order and the first hit wins, so a text listed under both Work and
# Education is Work.
PURPOSE_TEXT_RULES: list[tuple[str, list[str]]] = [
    ("Mass gathering events (Hajj, Olympics, World Cup)", ["4: festival"]),
    ("Work", [
        "4: Cross border worker (and also family)", "4: work", "4: in einer Schule arbeiten (freiwillig)",
        "4: My Job (Flight Attendant)", "4: Cabin Crew", "4: volunteering ", "4: mission humanitaire",
        "4: conference ", "4: volunteer work in a school", "4: volunteerwork", "4: Volunteer ", "4: volontariat",
        "4: work in a hospital", "4: Dreharbeiten", "4: voluntaria", "4: Voyage humanitaire", "4: construction",
        "4: NGO project", "4: Weltwärts Dienst", "4: work with surgeons", "4: tourism and voluntary work",
    ]),
    ("Education", [
        "4: formation ", "4: intership", "4: Internship", "4: Research", "4: research exchange ", "4: Studium",
        "4: University elective", "4: utlandsstudier", "4: stage en médecine", "4: stage médecine tropicale ",
        "4: studie", "4: stage médical ", "4: Uni (Austauschsemester?", "4: Auslandssemester",
        "4: mission humanitaire", "4: conference ", "4: Auslands Semester von der UZH", "4: forschungs Praktikum",
        "4: travail de Master en médecine", "4: Travail de terrain pour mon mémoire de master",
        "4: Austauschstudium", "4: Study", "4: Tourist und Ausbildung", "4: congres", "4: conference",
        "4: attending lectures", "4: Voyage humanitaire ",
    ]),
    ("Other", [
        "4: Altro", "4: Other", "5: moldova", "4: Autre", "4: Andere", "4: Militärdienst", "4: Freiwilligendienst",
        "4: Auswandern",
    ]),
    ("Visiting friends and relatives (VFR)", [
        "4: Hochzeit unseres Sohnes in Indien", "4: Besuch meiner Kinderpoliklink",
    ]),
    ("Leisure/tourist travellers", [
        "4: Tourist travelling and visiting friends", "5: Besuch Eishockeyturnier der Schweizer U16 Nationalmannschaft ",
        "4: Weihnachten/Neujahr", "4: Visiting", "4: Aufenthalt in einem Ashram ", "4: tourism, NGO", "4: holiday ",
    ]),
    ("Refugee/Ukraine", [
        "5: Беженец / мигрант (пожалуйста, укажите страну происхождения)",
        "5: Біженець / мігрант (будь ласка, введіть країну походження)",
        "5: Ukraine", "5: Ukraine ", "5: Украина ", "5: Украина", "5: украина", "5: Швейцария ",
        "5: Refugee / Migrant (please enter country of origin)", "5: Flüchtling / Migrant (bitte Herkunftsland angeben)",
        "5: refugee/Ukraine ", "5: Україна", "5: Réfugié / Migrant (veuillez indiquer le pays d'origine)",
    ]),
]

# Purposes given by developers while testing the app.
TEST_PURPOSES = ["4: testing push", "4: test", "5: test", "4: teat 130"]

# Symptom severity scale of the daily and follow-up questionnaires.
SEVERITY = {0: "none", 1: "mild", 2: "moderate", 3: "bad", 4: "very bad", 5: "medical"}

# Body temperature answer.
FEVER = {0: "none", 1: "not mesured", 2: "over 37.5", 3: "between 37.5 and 39", 4: "over 39"}

# Impact of symptoms on the day's activities.
IMPACT = {
    0: "Did not affect my activities",
    1: "Had a slight negative impact",
    2: "Had a moderate negative impact",
    3: "Had a major negative impact",
    4: "I couldnt do my daily activities due to my symptoms",
    5: "I had to seek medical attention for my symptoms",
    6: "I was hospitalised",
}

# Overall rating of the day.
DAY_RATING = {
    0: "It was a great day",
    1: "It was a good day",
    2: "It was an okay day",
    3: "It was quite a bad day",
    4: "It was a really bad day",
}

# Air quality index 1-5.
AIR_QUALITY = {1: "Good", 2: "Fair", 3: "Moderate", 4: "Poor", 5: "Very Poor"}

# Doctor consulted after the trip.
DOCTOR = {"true": "Yes", "false": "No"}


def to_double(c: Column | str) -> Column:
    """Numeric text to double; anything else (blank, 'n/a', words) is null."""
    col = F.col(c) if isinstance(c, str) else c
    return col.try_cast("double")


def recode(c: Column | str, mapping: Mapping, numeric: bool = False) -> Column:
    """Map codes to labels; unknown codes and nulls give null.

    With ``numeric`` the text is first read as a number, so "3" and "3.0"
    are the same code.
    """
    col = F.col(c) if isinstance(c, str) else c
    key = to_double(col) if numeric else col
    expr = None
    for code, label in mapping.items():
        cond = key == F.lit(float(code) if numeric else code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def recode_first(c: Column | str, rules: Sequence[tuple[str, Sequence[str]]], passthrough: bool = True) -> Column:
    """Free text to category: the first rule whose list holds the text wins.

    Texts no rule lists are kept as they are (or null without ``passthrough``).
    """
    col = F.col(c) if isinstance(c, str) else c
    expr = None
    for label, values in rules:
        cond = col.isin(list(values))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(col if passthrough else F.lit(None).cast("string"))


def travel_purpose(c: Column | str) -> Column:
    """Study purpose category from the coded or free-text purpose answer."""
    col = F.col(c) if isinstance(c, str) else c
    coded = recode(col, PURPOSE_CODES)
    return F.when(col.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(coded, recode_first(col, PURPOSE_TEXT_RULES)))


def severity_score(c: Column | str) -> Column:
    """Severity of a symptom, 0 to 5, from any of the ways that the app has coded it.

    Older answers only tell whether there was a symptom ('true', 'false' or a
    text after 'TRUE:'), which counts as 1 or 0, and so does an empty answer
    as 0.  Null for anything else.
    """
    col = F.col(c) if isinstance(c, str) else c
    number = to_double(col)
    return F.when(col.isNull() | col.isin("", "false"), 0).when((col == "true") | col.contains("TRUE:"), 1) \
        .when(number.isin(0, 1, 2, 3, 4, 5), number.cast("int"))
