"""Code dictionaries of the registry and case systems, and the column expressions that decode them.

Labels are output values, so they are kept exactly as the council publishes them, accents and
spellings included (professionals say ``Ex-Officio``, firms ``Ex-Oficcio``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Registry status of professionals: label -> status codes.
PROFESSIONAL_STATUS = {
    "Ativo": (1,),
    "Baixado por Solicitação": (2, 99),
    "Cancelado por Falecimento": (9,),
    "Baixado por Transferência": (3,),
    "Baixado por Vencimento": (5,),
    "Cancelamento Ex-Officio": (7, 8),
    "Cassado": (33,),
    "Suspenso": (6,),
}

# Registry status of firms: the same codes, with the firm system's own spelling of Ex-Oficcio.
FIRM_STATUS = {
    "Ativo": (1,),
    "Baixado por Solicitação": (2, 99),
    "Cancelado por Falecimento": (9,),
    "Baixado por Transferência": (3,),
    "Baixado por Vencimento": (5,),
    "Cancelamento Ex-Oficcio": (7, 8),
    "Cassado": (33,),
    "Suspenso": (6,),
}

UNKNOWN_STATUS = "Situação Desconhecida"

# Sex of professionals: label -> codes. Other codes are not reported.
SEX = {"female": (2,), "male": (1,)}

# Professional category: label -> codes; other codes decode to NULL.
PROFESSIONAL_CATEGORY = {"Contador": (1,), "Tecnico": (2,)}

# Firm types as published column names: column -> firm type codes; other codes are unknown.
FIRM_TYPE = {
    "nao_informado": (0, 4),
    "sociedade_profissional": (1,),
    "sociedade_mista": (2,),
    "baixado_por_solicitacao": (3, 1000, 1004, 1005, 1006, 1008),
    "auditoria_independente": (5,),
    "auditoria_e_contabilidade": (6,),
    "prazo_180_dias": (7,),
    "sociedade_empresaria_ltda": (1001,),
    "sociedade_simples_pura": (1002,),
    "sociedade_simples_limitada": (1003,),
}
UNKNOWN_FIRM_TYPE = "situacao_desconhecida"
FIRM_TYPE_COLUMNS = list(FIRM_TYPE) + [UNKNOWN_FIRM_TYPE]

# Regional-office districts: label -> district numbers. Other text passes through unchanged.
DISTRICT = {
    "RIO DE JANEIRO": (1, 28, 29, 30, 31, 34),
    "NITEROI": (3,),
    "MACAE": (5,),
    "CAMPOS DOS GOITACAZES": (6,),
    "ITAPERUNA": (7,),
    "NOVA FRIBURGO": (9,),
    "PETROPOLIS": (11,),
    "TRES RIOS": (12,),
    "DUQUE DE CAXIAS": (13,),
    "NOVA IGUAÇU": (14,),
    "ANGRA DOS REIS": (15,),
    "RESENDE": (17,),
    "VOLTA REDONDA": (18,),
    "BARRA DO PIRAÍ": (20,),
    "RIO BONITO": (21,),
    "TERESOPOLIS": (22,),
    "SAO JOAO DE MERITI": (24,),
    "CABO FRIO": (25,),
    "SAO GONÇALO": (26,),
    "ARARUAMA": (32,),
    "ITABORAI": (33,),
    "MANGARATIBA": (35,),
    "OUTROS ESTADOS": (999,),
}

# Subjects of administrative cases: label -> subject code.
CASE_SUBJECT = {
    "REGISTRO CADASTRAL DEFINITIVO SOCIEDADE": (3026,),
    "REGISTRO CADASTRAL DEFINITIVO - EMPRESÁRIO": (3017,),
    "ALTERAÇÃO DE REGISTRO (NOME) - PF": (3005,),
    "ALTERAÇÃO DE REGISTRO CADASTRAL - SOCIEDADE": (3029,),
    "BAIXA DE REGISTRO PROFISSIONAL": (3023,),
    "CANCELAMENTO DE REGISTRO(POR FALECIMENTO) - PF": (3007,),
    "RESTABELECIMENTO DE REGISTRO PROFISSIONAL": (3006,),
    "REGISTRO DEFINITIVO ORIGINÁRIO - PF": (3001,),
    "CANCELAMENTO REGISTRO CADASTRAL - SOCIEDADE": (3032,),
    "BAIXA DE REGISTRO CADASTRAL SOCIEDADE": (3031,),
    "CANCELAMENTO(FALECIMENTO DO TITULAR)- EMPRESÁRIO": (3022,),
    "ALTERAÇÃO DE REGISTRO CADASTRAL - EMPRESÁRIO": (3020,),
}
UNKNOWN_SUBJECT = "Assunto Desconhecido"


def known_codes(mapping: dict[str, tuple[int, ...]]) -> list[int]:
    """All codes of a dictionary, in ascending order."""
    return sorted({code for codes in mapping.values() for code in codes})


def decode(code: Column, mapping: dict[str, tuple[int, ...]], default: str | None = None) -> Column:
    """Maps many codes to one label, else ``default`` (NULL when None). One CASE expression."""
    expr = None
    for label, codes in mapping.items():
        cond = code.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default).cast("string"))


def district_number(code_text: Column) -> Column:
    """District text read as an integer, blanks around it allowed; NULL when it is not a number."""
    return F.trim(code_text).try_cast("int")


def decode_district(code_text: Column) -> Column:
    """District label: a known number decodes to its office, any other text passes unchanged."""
    number = district_number(code_text)
    expr = None
    for label, codes in DISTRICT.items():
        cond = number.isin(list(codes))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(code_text)


def professional_status(code: Column) -> Column:
    return decode(code, PROFESSIONAL_STATUS, UNKNOWN_STATUS)


def firm_status(code: Column) -> Column:
    return decode(code, FIRM_STATUS, UNKNOWN_STATUS)


def firm_type(code: Column) -> Column:
    return decode(code, FIRM_TYPE, UNKNOWN_FIRM_TYPE)


def case_subject(code: Column) -> Column:
    return decode(code, CASE_SUBJECT, UNKNOWN_SUBJECT)


def professional_category(code: Column) -> Column:
    return decode(code, PROFESSIONAL_CATEGORY)
