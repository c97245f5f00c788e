"""Table schemas, feature lists and wire-format key spellings.

Every reader in the package passes these schemas explicitly, so no job pays for
schema inference and a column whose type drifts fails at the scan instead of
deep inside a job.
"""

from __future__ import annotations

# The eleven model features, in the order the risk model consumes them.
FEATURES = [
    "Applicant_Income",
    "Coapplicant_Income",
    "Loan_Amount",
    "Loan_Term_Months",
    "Credit_History",
    "CIBIL_Score",
    "Debt_to_Income_Ratio",
    "Existing_EMIs",
    "Number_of_Previous_Loans",
    "Default_History_Count",
    "Employment_Length_Years",
]
DOUBLE_FEATURES = {"Debt_to_Income_Ratio"}

LOAN_APPLICATIONS = (
    "Application_Key BIGINT, Loan_ID STRING, Borrower_ID BIGINT, Submitted_At TIMESTAMP, "
    "Applicant_Income INT, Coapplicant_Income INT, Loan_Amount INT, Loan_Term_Months INT, "
    "Credit_History INT, CIBIL_Score INT, Debt_to_Income_Ratio DOUBLE, Existing_EMIs INT, "
    "Number_of_Previous_Loans INT, Default_History_Count INT, Employment_Length_Years INT, "
    "Loan_Status STRING, Property_Area STRING, Purpose_of_Loan STRING, "
    "Customer_Feedback STRING, Channel STRING"
)

# Text columns of a raw intake line, in file order.
INTAKE_TEXT_COLUMNS = ["Loan_ID"] + FEATURES + [
    "Loan_Status",
    "Property_Area",
    "Purpose_of_Loan",
    "Customer_Feedback",
]
LOAN_INTAKE_RAW = "intake_row_id BIGINT, source_file STRING, line_no INT, " + ", ".join(
    f"{c} STRING" for c in INTAKE_TEXT_COLUMNS
)

APPLICATION_MESSAGES = "seq BIGINT, partition_id INT, enqueued_at TIMESTAMP, body BINARY"

REPAYMENTS = (
    "payment_id BIGINT, Application_Key BIGINT, installment_no INT, due_date DATE, "
    "amount_due INT, amount_paid INT, paid_at TIMESTAMP, status STRING, posted_at TIMESTAMP, "
    "pay_channel STRING"
)

SERVICING_EVENTS = (
    "event_id BIGINT, event_time TIMESTAMP, received_at TIMESTAMP, Borrower_ID BIGINT, "
    "event_type STRING, source STRING, payload STRING"
)

BORROWERS = (
    "Borrower_ID BIGINT, Full_Name STRING, Customer_Segment STRING, City STRING, "
    "Property_Area STRING, Date_Of_Birth DATE, Email STRING, Joined_At TIMESTAMP"
)

SENTIMENT_LEXICON = "term STRING, weight INT, role STRING"

RISK_COEFFICIENTS = "model_id STRING, feature STRING, coefficient DOUBLE"

TABLES = {
    "loan_applications": LOAN_APPLICATIONS,
    "loan_intake_raw": LOAN_INTAKE_RAW,
    "application_messages": APPLICATION_MESSAGES,
    "repayments": REPAYMENTS,
    "servicing_events": SERVICING_EVENTS,
    "borrowers": BORROWERS,
    "sentiment_lexicon": SENTIMENT_LEXICON,
    "risk_coefficients": RISK_COEFFICIENTS,
}

# Columns that identify a row: rows equal in these are copies of one record,
# so deduplicating on them equals deduplicating on the whole row.
ROW_KEYS = {
    "loan_applications": ["Application_Key"],
    "repayments": ["payment_id"],
    "servicing_events": ["event_id"],
}

# Application message keys: the consumer spelling first, then the producer one.
WIRE_KEYS = [
    ("Loan_ID", "LoanID"),
    ("Applicant_Income", "ApplicantIncome"),
    ("Loan_Amount", "LoanAmount"),
    ("CIBIL_Score", "CIBILScore"),
    ("Debt_to_Income_Ratio", "DebtToIncomeRatio"),
    ("Employment_Length_Years", "EmploymentYears"),
    ("Number_of_Previous_Loans", "PreviousLoans"),
    ("Default_History_Count", "DefaultHistory"),
    ("Property_Area", "PropertyArea"),
]
CONSUMER_KEYS = [c for c, _ in WIRE_KEYS]
PRODUCER_KEYS = [p for _, p in WIRE_KEYS]

# Columns of an alert row, as the fraud job publishes them.
ALERT_COLUMNS = [
    "Loan_ID",
    "Applicant_Income",
    "Loan_Amount",
    "CIBIL_Score",
    "Debt_to_Income_Ratio",
    "FraudFlag",
    "Fraud_Flag",
]
