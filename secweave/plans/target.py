"""The target platform's table schema and reference codes."""

from secweave.operators.columns import TargetColumn

# The schema of the target's securities table, in column order.
MART_LAYOUT = (
    TargetColumn("SECURITY_ID", "security_id", width=50),
    TargetColumn("CUSIP", "cusip", width=9, fixed_width=True),
    TargetColumn("ISIN", "isin", width=12, fixed_width=True),
    TargetColumn("SEDOL", "sedol", width=7, fixed_width=True),
    TargetColumn("TICKER_SYMBOL", "ticker", width=20),
    TargetColumn("SECURITY_NAME", "security_name", width=100),
    TargetColumn("SECURITY_DESCRIPTION", "security_description", width=255),
    TargetColumn("ISSUER_NAME", "issuer", width=100),
    TargetColumn("ASSET_CLASS_CODE", "tgt_asset_class_code", width=10),
    TargetColumn("ASSET_CLASS", "tgt_asset_class", width=100),
    TargetColumn("STRATEGY_CODE", "tgt_strategy_code", width=20),
    TargetColumn("STRATEGY_DESCRIPTION", "tgt_strategy_desc", width=255),
    TargetColumn("SECURITY_TYPE", "tgt_security_type", width=20),
    TargetColumn("BASE_CURRENCY", "currency_iso", width=3, fixed_width=True),
    TargetColumn("COUNTRY_CODE", "country_iso", width=2, fixed_width=True),
    TargetColumn("MATURITY_DATE", "maturity_date", "date"),
    TargetColumn("COUPON_RATE", "coupon_rate", "decimal(10,6)"),
    TargetColumn("PRICE", "latest_price", "decimal(18,6)"),
    TargetColumn("PRICE_DATE", "price_date", "date"),
    TargetColumn("MARKET_CAP", "market_cap", "decimal(20,2)"),
    TargetColumn("STATUS", "tgt_status", width=1, fixed_width=True),
)

# Trailing audit columns that record how each row was mapped. The target ignores them.
AUDIT_LAYOUT = (
    TargetColumn("_L1_MAPPING_METHOD", "mapping_method"),
    TargetColumn("_L2_MAPPING_METHOD", "strategy_mapping_method"),
    TargetColumn("_SRC_ASSET_CLASS_CODE", "src_asset_class_code"),
    TargetColumn("_TRANSFORMATION_TS", "converted_at", "timestamp"),
)

# The target's asset class codes.
ASSET_CLASS_CODES = tuple("""
    ACOM AHFN AINF APRE ARET CASH CONV EQD EQEM EQI EQLG EQSM FIAB FIC FIEM FIG FIHY FIIG FIIN FIM FIMB
    FITIP MLTB OTHR PREF
    """.split())

# The target's security types, each with the source type codes that map to it.
SECURITY_TYPE_GROUPS = {
    "EQUITY": ("EQ", "EQUITY", "STK"),
    "FIXED_INCOME": ("FI", "BOND", "FIXED"),
    "OPTION": ("OPT", "OPTION"),
    "FUTURE": ("FUT", "FUTURE"),
    "CASH_EQUIV": ("CASH", "MM"),
    "CONVERTIBLE": ("CONV", "CONVERT"),
    "PREFERRED": ("PREF", "PFD"),
    "ALTERNATIVE": ("ALT", "ALTERNATIVE"),
}
OTHER_SECURITY_TYPE = "OTHER"
SECURITY_TYPES = (*SECURITY_TYPE_GROUPS, OTHER_SECURITY_TYPE)

# Active, inactive and unknown.
STATUSES = ("A", "I", "U")

# Fallback values for a class or strategy with no applicable crosswalk entry.
FALLBACK_CLASS_CODE = "OTHR"
FALLBACK_CLASS_LABEL = "Other / Unclassified"
FALLBACK_STRATEGY_CODE = "OTHR_DEF"
FALLBACK_STRATEGY_LABEL = "Other - Unclassified"
FALLBACK_PRIORITY = 99

# Mapping methods, as recorded in the audit columns.
DIRECT = "DIRECT"
PARENT_ROLLUP = "PARENT_ROLLUP"
ASSET_CLASS_DEFAULT = "ASSET_CLASS_DEFAULT"
FALLBACK = "FALLBACK"
CLASS_METHODS = (DIRECT, PARENT_ROLLUP, FALLBACK)
STRATEGY_METHODS = (DIRECT, ASSET_CLASS_DEFAULT, FALLBACK)
