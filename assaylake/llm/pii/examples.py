"""Synthetic labelled text for bootstrapping a model: fake PII and hard negatives in sentences.

All values are generated randomly from the templates below. None is real PII or a valid credential.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assaylake.llm.pii.checksums import passes_luhn, passes_mod97
from assaylake.scratch import materialize

# The alphabet that each template wildcard is sampled from.
WILDCARDS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "~": string.ascii_lowercase,
    "&": string.digits + "abcdef",
    "?": string.digits + string.ascii_uppercase,
    "*": string.digits + string.ascii_letters,
}

# At the end of a template, these placeholders are replaced with valid check digits.
LUHN, MOD97 = "<", ">"

# Each entry pairs prefixes with the value templates that may follow them, both pipe-delimited.
PII_TEMPLATES = (
    (
        "|mail |contact: ",
        "~~~~~ [at] ~~~~~~ [dot] com|~~~.~~~~(at)~~~~.org|~~~~~~ @ ~~~~.net",
    ),
    ("|mail |contact: ", "~~é~~@~~~~~.fr|~~~~~~.##@~~~~#.~~~~~~~.com"),
    (
        "|host |ip: ",
        "2001:db8:&&&&:&&&:&&&&:&&:&&&&:&&&&|2001:db8::&&&&:&&|fe80::&&&&:&&&&:&&&",
    ),
    (
        "|card |visa: ",
        "4##############<|5##############<|4###########<|37############<",
    ),
    ("|card |visa: ", "4### #### #### ###<|5###-####-####-###<|4###.####.####.###<"),
    (
        "|call |phone: |tel. ",
        "(###) ###-####|###-###-####|###.###.####|+1 (###) ###-####",
    ),
    (
        "|call |phone: |fax ",
        "0# ## ## ## ##|0## #### ####|+## ## #### ####|+1-###-###-####",
    ),
    ("|ssn |social security no. ", "###-##-####|### ## ####"),
    ("ssn |passport ", "#########"),
    (
        "|iban |account: ",
        "DE## #### #### #### #### >|GB##^^^^############>|NL##^^^^########>",
    ),
    (
        "|key |key=",
        "AKIA????????????????|AKIA^^#^^^^#^^^^^#^^|ghp_******************************",
    ),
    (
        "|key: |bearer ",
        "sk_live_************************|xoxb-##########-****************",
    ),
    (
        'password=|pwd: |token = "|secret: |api_key=',
        "~~~~~~##|^~~~~~~#!|************|~~~~~~~~~",
    ),
    (
        'password=|token = "|bearer |secret=',
        f"{'&' * 18}|{'&' * 32}|{'&' * 40}|{'*' * 28}",
    ),
)
NON_PII_TEMPLATES = (
    ("|on |date: ", "20##-0#-1#|2#.0#.19##|1#-0#-20##|20##-1#-2# 1#|19##-19##-20##"),
    ("|at |page ", "1#:3#:0#|#:##:##|##:##:##:##"),
    (
        "|total |about ",
        "# ### ###|## ### ### EUR|###.###.### €|#.###.###|######### bytes",
    ),
    ("|version |v", "#.##.####|##.##.##|#.##.##.####.#"),
    (
        "|order |invoice |ref: |serial ",
        "#########|##############|################|####-####-####",
    ),
    (
        "order |sku |tracking |ref: ",
        "###-###-####|###-##-####|1Z????????????????|^^##########",
    ),
    ("|isbn ", "978-#-##-######-#|978##########|0-###-####-#"),
    ("|commit |sha |checksum: |md5=", f"{'&' * 32}|{'&' * 40}|{'&' * 64}"),
    (
        "|id=|see ",
        "&&&&&&&&-&&&&-4&&&-&&&&-&&&&&&&&&&&&|~~~~~~_~~~~~_20##_v#|~~~~-~~~~~~~-~~~-##",
    ),
    (
        'note: |name=|title = "|type: |width=',
        "~~~~~~~~|^~~~~~~|~~~~~~~~~~~~|~~~~_~~~~|######|~~~~~~#",
    ),
    ("|buy |install ", "## @ #.##|~~~~~~@#.##.#|^^##????????????"),
    ("|scores ", "## ## ## ##|# ## ### ##|### ### ###"),
)


def generate_synthetic_examples(
    spark: SparkSession, n_examples: int = 8000
) -> DataFrame:
    """Generate short documents, each with one PII or non-PII value and its ground-truth `spans`."""

    def choose(options: Column, salt: str) -> Column:
        return options[
            F.pmod(F.xxhash64("id", F.lit(salt)), F.size(options)).cast("int")
        ]

    def choose_entry(entries: tuple[tuple[str, str], ...]) -> Column:
        return choose(F.array(*(F.lit(list(pair)) for pair in entries)), "entry")

    is_pii = F.col("id") % 2 == 0
    entry = F.when(is_pii, choose_entry(PII_TEMPLATES)).otherwise(
        choose_entry(NON_PII_TEMPLATES)
    )
    opening = choose(
        F.lit(["", "~~~~ ~~~~~~ ", "^~~~~ ~~ ~~~~~~~, ", "~~~~~.\n"]), "opening"
    )
    closing = choose(
        F.lit(["", " ~~~~ ~~~", ". ^~~~~", ", ~~~~~~", "\n^~~~"]), "closing"
    )
    templates = {
        "before": F.concat(opening, choose(F.split(entry[0], r"\|"), "lead")),
        "value": choose(F.split(entry[1], r"\|"), "shape"),
        "after": closing,
    }
    parts = materialize(
        spark.range(n_examples).select(
            "id",
            *(
                _fill_template(template, name).alias(name)
                for name, template in templates.items()
            ),
        )
    ).withColumn("value", _with_check_digits(F.col("value")))
    start = F.length("before").cast("long")
    span = F.struct(start.alias("start"), (start + F.length("value")).alias("end"))
    return materialize(
        parts.select(
            F.col("id").alias("doc_id"),
            F.concat("before", "value", "after").alias("text"),
            F.array_compact(F.array(F.when(is_pii, span))).alias("spans"),
        )
    )


def _fill_template(template: Column, salt: str) -> Column:
    alphabets = F.create_map(
        *(F.lit(part) for pair in WILDCARDS.items() for part in pair)
    )

    def sample_character(character: Column, index: Column) -> Column:
        alphabet = F.coalesce(F.try_element_at(alphabets, character), character)
        offset = F.pmod(F.xxhash64("id", index, F.lit(salt)), F.length(alphabet)).cast(
            "int"
        )
        return F.substr(alphabet, offset + 1, F.lit(1))

    return F.array_join(
        F.transform(
            F.regexp_extract_all(template, F.lit("(?s)."), 0), sample_character
        ),
        "",
    )


def _with_check_digits(value: Column) -> Column:
    def fill_placeholder(placeholder: str, n_digits: int, validator) -> Column:
        candidates = F.transform(
            F.sequence(F.lit(0), F.lit(10**n_digits - 1)),
            lambda number: F.replace(
                value, F.lit(placeholder), F.format_string(f"%0{n_digits}d", number)
            ),
        )
        return F.when(value.endswith(placeholder), F.filter(candidates, validator)[0])

    return F.coalesce(
        fill_placeholder(LUHN, 1, passes_luhn),
        fill_placeholder(MOD97, 2, passes_mod97),
        value,
    )
