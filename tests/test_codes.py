"""Code dictionaries decode exactly, including odd text and unknown codes."""

from pyspark.sql import functions as F

from quorum.functions import codes


def test_district_text_decodes_numbers_and_passes_other_text(spark):
    rows = [("001",), ("1",), ("  7",), ("003 ",), ("040",), ("RJX",), ("",), ("   ",), (None,), ("999",), ("34",)]
    df = spark.createDataFrame(rows, "d string")
    got = [r[0] for r in df.select(codes.decode_district(F.col("d"))).collect()]
    assert got == ["RIO DE JANEIRO", "RIO DE JANEIRO", "ITAPERUNA", "NITEROI", "040", "RJX", "", "   ", None,
                   "OUTROS ESTADOS", "RIO DE JANEIRO"]


def test_status_labels_differ_between_registers(spark):
    df = spark.createDataFrame([(7,), (8,), (99,), (4,), (None,)], "c int")
    prof = [r[0] for r in df.select(codes.professional_status(F.col("c"))).collect()]
    firm = [r[0] for r in df.select(codes.firm_status(F.col("c"))).collect()]
    assert prof == ["Cancelamento Ex-Officio"] * 2 + ["Baixado por Solicitação"] + ["Situação Desconhecida"] * 2
    assert firm == ["Cancelamento Ex-Oficcio"] * 2 + ["Baixado por Solicitação"] + ["Situação Desconhecida"] * 2


def test_firm_types_subjects_and_categories(spark):
    df = spark.createDataFrame([(0,), (4,), (1005,), (1007,), (2000,), (None,)], "c int")
    assert [r[0] for r in df.select(codes.firm_type(F.col("c"))).collect()] == [
        "nao_informado", "nao_informado", "baixado_por_solicitacao", "situacao_desconhecida",
        "situacao_desconhecida", "situacao_desconhecida"]
    subjects = spark.createDataFrame([(3001,), (3033,), (None,)], "c int")
    assert [r[0] for r in subjects.select(codes.case_subject(F.col("c"))).collect()] == [
        "REGISTRO DEFINITIVO ORIGINÁRIO - PF", "Assunto Desconhecido", "Assunto Desconhecido"]
    cats = spark.createDataFrame([(1,), (2,), (0,), (None,)], "c int")
    assert [r[0] for r in cats.select(codes.professional_category(F.col("c"))).collect()] == [
        "Contador", "Tecnico", None, None]
    assert len(codes.FIRM_TYPE_COLUMNS) == 11
    assert codes.known_codes(codes.DISTRICT) == [1, 3, 5, 6, 7, 9, 11, 12, 13, 14, 15, 17, 18, 20, 21, 22, 24,
                                                 25, 26, 28, 29, 30, 31, 32, 33, 34, 35, 999]
