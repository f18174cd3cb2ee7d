"""Scalar text functions: MD5 keys, file-name stamps, item lists, prompts and echo folding."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

# Placeholder the prompt template carries once; replaced by the batch's item list.
PROMPT_PLACEHOLDER = "{input_string}"

# Shows the answer wanted by a made-up sample instead of describing each field.
DEFAULT_PROMPT_TEMPLATE = (
    "Extraia dados de catálogo das descrições de produtos no fim desta mensagem.\n"
    "Exemplo: para \"BISC ESTRELA CHOC 140G\" a resposta é\n"
    '[{"item": "BISC ESTRELA CHOC 140G", "nome": "Biscoito de chocolate", "marca": "Estrela", '
    '"tamanho": "140 g", "produto_base": "Biscoito", "categoria": "Alimento", '
    '"comestivel": "SIM"}]\n'
    "Copie cada descrição em item sem mudar nada. Valores aceitos em categoria: Alimento, Bebida, "
    "Não Alimento; em comestivel: SIM, NÃO. Devolva um só array JSON com um objeto por descrição "
    "e nenhum outro texto.\nDescrições: " + PROMPT_PLACEHOLDER
)


def md5_hex(text: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 bytes of ``text``; null stays null."""
    return F.md5(text)


def register_md5_function(spark: SparkSession, name: str = "product_md5") -> None:
    """Register a session SQL function ``name(s STRING) -> STRING`` returning ``md5(s)``."""
    if not name.replace("_", "").isalnum():
        raise ValueError(f"invalid function name {name!r}")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(s STRING) "
              "RETURNS STRING RETURN md5(s)")


def _file_name_stamp(file_name: Column) -> tuple[Column, list[Column]]:
    """(is there a 14-digit stamp, [year, month, day, hour, minute, second]) of a file name."""
    parts = F.split(file_name, "-")
    last = F.regexp_replace(F.element_at(parts, -1), r"\.json$", "")
    stamp = F.substring(F.concat(F.element_at(parts, -2), last), 1, 14)
    ok = (F.size(parts) >= 2) & F.regexp_like(stamp, F.lit(r"^[0-9]{14}$"))
    fields = [F.substring(stamp, pos, n).cast("int")
              for pos, n in ((1, 4), (5, 2), (7, 2), (9, 2), (11, 2), (13, 2))]
    return ok, fields


def file_name_timestamp(file_name: Column) -> Column:
    """Processing time encoded in a file name ``<..>-yyyyMMdd-HHmmss[extra digits].json``.

    The name is split on ``-``; the last two parts are joined after removing a final
    ``.json``; the first 14 characters are read as ``yyyyMMddHHmmss`` in UTC. Null when there
    are fewer than two parts, the 14 characters are not all digits, or the instant is
    impossible (month 13, day 32, hour 24).
    """
    ok, (y, mo, d, h, mi, sec) = _file_name_stamp(file_name)
    instant = F.try_make_timestamp(y, mo, d, h, mi, sec.cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(ok, instant)


def file_name_local_time(file_name: Column) -> Column:
    """The same stamp as a ``timestamp_ntz`` wall-clock value, independent of session zone."""
    ok, (y, mo, d, h, mi, sec) = _file_name_stamp(file_name)
    return F.when(ok, F.try_make_timestamp_ntz(y, mo, d, h, mi, sec.cast("decimal(16,6)")))


def plain_item_list(items: Column) -> Column:
    """``[a, b, c]``: items joined by ``, `` without quotes (ambiguous if items hold ``, ``)."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def json_item_list(items: Column) -> Column:
    """The items as a JSON array of strings; parsing it gives the items back exactly."""
    return F.to_json(items)


def render_prompt(template: str, item_list: Column) -> Column:
    """``template`` with its placeholder replaced literally by ``item_list``.

    ``replace`` is not a pattern or format operation, so braces, ``%`` and ``$`` in the
    template or the items stay as they are.
    """
    if template.count(PROMPT_PLACEHOLDER) != 1:
        raise ValueError(f"the template must contain {PROMPT_PLACEHOLDER} exactly once")
    return F.replace(F.lit(template), F.lit(PROMPT_PLACEHOLDER), item_list)


def _fold(s: str | None) -> str | None:
    import unicodedata
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s)
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return bare.lower().strip().rstrip(".")


@pandas_udf(StringType())
def fold_echo(text: pd.Series) -> pd.Series:
    """Fold text for matching echoes: NFD, drop combining marks, lower case, trim, drop dots.

    Spark has no Unicode normalisation function, so this small helper runs in Python on Arrow
    batches; it is applied only to refused answer records and their requests.
    """
    return text.map(_fold)


def _fold_spelling(s: str | None) -> str | None:
    import unicodedata
    if s is None:
        return None
    decomposed = unicodedata.normalize("NFD", s.lower())
    return "".join(c for c in decomposed if not (c.isspace() or unicodedata.category(c)[0] == "M"))


@pandas_udf(StringType())
def fold_spelling(text: pd.Series) -> pd.Series:
    """Text in lower case without accents and white space, to find spellings of one description.

    Like ``fold_echo`` a small Python helper on Arrow batches; apply it to distinct texts.
    """
    return text.map(_fold_spelling)
