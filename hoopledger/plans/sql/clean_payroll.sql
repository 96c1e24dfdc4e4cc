-- uses: typed_payroll
SELECT * EXCLUDE (row_idx) FROM typed_payroll WHERE payroll IS NOT NULL
