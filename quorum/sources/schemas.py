"""Declared schemas of the council's raw extracts.

Money is decimal(19,4) in R$; timestamps carry no zone; codes are integers; ids, flags and
free text are strings and keep their dirt (case, blanks) until a report normalises them.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)

PAYMENTS = T.StructType([
    T.StructField("slip_no", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("paid_on", T.TimestampNTZType()),
    T.StructField("amount", MONEY),
    T.StructField("reg_no", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])

DEBTS = T.StructType([
    T.StructField("ledger", T.StringType()),
    T.StructField("reg_no", T.StringType()),
    T.StructField("debit_code", T.IntegerType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("installment_count", T.IntegerType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("amount", MONEY),
    T.StructField("enforced_on", T.DateType()),
    T.StructField("principal", MONEY),
])

DEBT_SLIPS = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("slip_no", T.StringType()),
    T.StructField("issued_on", T.DateType()),
    T.StructField("ledger", T.StringType()),
    T.StructField("reg_no", T.StringType()),
    T.StructField("debit_code", T.IntegerType()),
    T.StructField("installment_no", T.IntegerType()),
    T.StructField("installment_count", T.IntegerType()),
    T.StructField("due_on", T.DateType()),
    T.StructField("amount", MONEY),
])

DEBIT_CODES = T.StructType([
    T.StructField("debit_code", T.IntegerType()),
    T.StructField("description", T.StringType()),
    T.StructField("in_reports", T.StringType()),
])

PROFESSIONALS = T.StructType([
    T.StructField("reg_no", T.StringType()),
    T.StructField("full_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("sex_code", T.IntegerType()),
    T.StructField("category_code", T.IntegerType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("registered_on", T.DateType()),
])

FIRMS = T.StructType([
    T.StructField("reg_no", T.StringType()),
    T.StructField("firm_name", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("firm_type_code", T.IntegerType()),
    T.StructField("record_type", T.StringType()),
    T.StructField("registered_on", T.DateType()),
])

STUDENTS = T.StructType([
    T.StructField("student_no", T.StringType()),
    T.StructField("graduated_on", T.StringType()),
    T.StructField("status_code", T.IntegerType()),
    T.StructField("class_code", T.IntegerType()),
    T.StructField("record_type", T.StringType()),
])

ADDRESSES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("reg_no", T.StringType()),
    T.StructField("district_code", T.StringType()),
    T.StructField("is_active", T.StringType()),
    T.StructField("is_mailing", T.StringType()),
    T.StructField("street", T.StringType()),
    T.StructField("postal_code", T.StringType()),
])

CASES = T.StructType([
    T.StructField("case_id", T.LongType()),
    T.StructField("subject_code", T.IntegerType()),
    T.StructField("opened_at", T.TimestampNTZType()),
    T.StructField("case_type", T.StringType()),
    T.StructField("location_code", T.IntegerType()),
    T.StructField("state_code", T.IntegerType()),
    T.StructField("reg_no", T.StringType()),
])

CASE_MOVEMENTS = T.StructType([
    T.StructField("movement_id", T.LongType()),
    T.StructField("case_id", T.LongType()),
    T.StructField("moved_at", T.TimestampNTZType()),
    T.StructField("state_code", T.IntegerType()),
    T.StructField("location_code", T.IntegerType()),
])

OBSERVATIONS = T.StructType([
    T.StructField("obs_id", T.LongType()),
    T.StructField("observed_on", T.DateType()),
    T.StructField("value", MONEY),
    T.StructField("category", T.StringType()),
])

SCHEMAS = {
    "payments": PAYMENTS,
    "debts": DEBTS,
    "debt_slips": DEBT_SLIPS,
    "debit_codes": DEBIT_CODES,
    "professionals": PROFESSIONALS,
    "firms": FIRMS,
    "students": STUDENTS,
    "addresses": ADDRESSES,
    "cases": CASES,
    "case_movements": CASE_MOVEMENTS,
    "observations": OBSERVATIONS,
}
