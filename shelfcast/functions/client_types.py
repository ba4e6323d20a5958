"""Classify clients into standard types by keywords in the shop name."""

from pyspark.sql import Column

from shelfcast.functions.keyword_rules import KeywordRule, apply_rules

UNIDENTIFIED = "SEM IDENTIFICACAO"
SMALL_FRANCHISE = "FRANQUIA PEQUENA"

# Generic types that carry almost no information about a shop.
CATCH_ALL_TYPES = (UNIDENTIFIED, SMALL_FRANCHISE)

# The standard type labels and their name keywords, in order of precedence.
STANDARD_RULES = (
    KeywordRule(
        "EDUCACAO",
        ("ESCOLA", "COLEG", "UNIV", "ESCU", "INSTI", "PREPAR", "C E S U", "CESU"),
    ),
    KeywordRule("POSTO", ("POSTO",)),
    KeywordRule("HOSPITAL", ("FARMA", "HOSPITAL", "CLINI")),
    KeywordRule(
        "RESTAURANTE",
        (
            "CASA",
            "CAFE",
            "REST",
            "BURGER",
            "TACO",
            "TORTA",
            "TAQUER",
            "HOTDOG",
            "COMEDOR",
            "ERIA",
            "BURGU",
            "DON",
        ),
    ),
    KeywordRule(
        "MERCADOS/COMERCIOS GERAIS",
        (
            "ABARROTES",
            "TIENDITA",
            "COMERCIAL",
            "BODEGA",
            "DEPOSITO",
            "MERCADO",
            "CAMBIO",
            "MARKET",
            "MART",
            "MINI",
            "PLAZA",
            "MISC",
            "ELEVEN",
            "EXP",
            "SNACK",
            "LOCAL",
            "COMODIN",
            "PROVIDENCIA",
        ),
    ),
    KeywordRule("SUPER MERCADO", ("SAMS CLUB", "SUPER"), counts_as_known=False),
    KeywordRule("MERCADO FRESCO", ("VERDU", "FRUT")),
    KeywordRule("SERVICOS", ("HOTEL", "MOTEL")),
    KeywordRule("LOJA OXXO", ("OXXO",)),
    KeywordRule("CORREIOS", ("REMISION",)),
    KeywordRule("GOVERNO", ("POLICIA", "CONASUPO")),
    KeywordRule("LOJA BIMBO", ("BIMBO",)),
    KeywordRule(
        SMALL_FRANCHISE, ("LA", "EL", "DE", "LOS", "Y", "SAN", "AG", "MI", "MA", "II")
    ),
)


def client_type(name_column: str) -> Column:
    """Map a shop name to one of the 14 standard types, or null if the name is null.

    A supermarket keyword alone does not identify a shop: ``SUPER SOL`` is unidentified, while
    ``SUPER DEL SUR`` is a supermarket because it also contains ``DE``.
    """
    return apply_rules(name_column, STANDARD_RULES, UNIDENTIFIED)
