"""Labels, tokens and defaults shared by every claimscope job.

The literal values below are fixed by the claim exports and by the
dashboard's outputs: they must be written exactly as here.
"""

# Label given to any text field that is missing after cleaning.
UNKNOWN = "Não Identificado"

# City label of a claim whose route is not in the route dimension.
UNMATCHED_CITY = "Não Identificada"

# City and district label used when no delivery note could be read at all.
NO_ROUTE_DATA = "Sem dados"

# Claim kinds: damaged items and missing items.
DAMAGE = "Dano"
SHORTAGE = "Falta"
KINDS = (DAMAGE, SHORTAGE)

# Channel stamped on damage lines, which carry no sales channel.
NO_CHANNEL = "N/A"

# Company stamped on every shortage line; the shortage feed serves one client.
DEFAULT_SHORTAGE_COMPANY = "NATURA"

# Whole-value tokens that spreadsheet exports write for a missing cell.
NA_TOKENS = (
    "", "N/A", "n/a", "#N/A", "NA", "<NA>", "NULL", "null",
    "NaN", "-NaN", "nan", "-nan", "None",
)

# Characters stripped from both ends of text: Python's str.isspace() set,
# i.e. ASCII controls that count as space plus every Unicode space separator.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Year-less month labels, January first, as the dashboard prints them.
MONTH_LABELS = ("Jan", "Fev", "Mar", "Abr", "Mai", "Jun",
                "Jul", "Ago", "Set", "Out", "Nov", "Dez")

# Key values that mean "nobody" once upper-cased.  The strict set also treats
# 'N/A' as unknown; the loose one keeps it.
UNKNOWN_KEYS_LOOSE = ("NÃO IDENTIFICADO", "NAN", "")
UNKNOWN_KEYS_STRICT = UNKNOWN_KEYS_LOOSE + ("N/A",)

# ABC (Pareto) class labels and their default cumulative-share cuts.
ABC_LABELS = ("A (Crítico - 70%)", "B (Atenção - 20%)", "C (Normal - 10%)")
ABC_CUTS = (70.0, 90.0)

# Fraud and audit rule reasons.
REASON_HIGH_VOLUME = "Volume Crítico"
REASON_REPEATED = "Reclamação Idêntica"
REASON_FANOUT = "Motorista Risco: +20 Clientes Afetados"
REASON_ORIGIN_ERROR = "Isento: Erro de Origem / Falta"

# Description fragments that point to an error at origin (matched ignoring case).
ORIGIN_ERROR_PATTERNS = (
    "falta de volume", "volume inteiro", "volume faltante",
    "sacola", "presente", "trocado", "inversão",
)

# Default rule thresholds.
HIGH_VOLUME_MIN = 50.0
REPEATED_MIN = 10.0
FANOUT_MAX_CUSTOMERS = 20

# Canonical claim columns, in output order.
CLAIM_COLUMNS = (
    "kind", "line_id", "customer", "order_id", "courier", "branch", "category",
    "route", "quantity", "period", "company", "channel", "occurred_at",
    "description",
)

# Columns of a fraud or audit rule hit.
ALERT_COLUMNS = (
    "reason", "kind", "line_id", "customer", "order_id", "quantity",
    "courier", "branch", "channel", "description",
)

# Detail layouts used by drill-down tables and printed reports.
OVERVIEW_LAYOUT = (
    "customer", "company", "channel", "courier", "branch", "order_id",
    "quantity", "route", "category", "period", "description",
)
KIND_LAYOUT = (
    "courier", "branch", "quantity", "descricao_ocorrencia", "customer", "order_id",
    "company", "channel", "route", "category", "period", "description",
)
