-- Wireline service-revenue ledger lines.
SELECT * FROM ledger_lines WHERE sub_business_line = 'WLES' AND account_category = 'Service Revenue'
