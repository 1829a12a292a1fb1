-- uses: rule_checks
SELECT * EXCLUDE (stored) FROM rule_checks WHERE NOT stored
