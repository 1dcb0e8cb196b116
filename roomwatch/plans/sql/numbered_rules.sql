-- Typed rule rows, each with its own number so equal rows stay apart.
SELECT row_number() OVER () AS rule_row, * FROM typed_rules
