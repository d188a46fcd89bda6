WITH RECURSIVE pairs AS (SELECT DISTINCT ui_acct_num, ein FROM payroll_quarters),
reached AS (
    SELECT ui_acct_num AS start, ui_acct_num FROM pairs
    UNION
    SELECT start, other.ui_acct_num
    FROM reached JOIN pairs USING (ui_acct_num) JOIN pairs AS other USING (ein)
), members AS (
    SELECT ui_acct_num, min(start) AS group_id FROM reached GROUP BY ALL
), sizes AS (
    SELECT group_id, count(DISTINCT ui_acct_num) AS accounts, count(DISTINCT ein) AS employer_numbers
    FROM members JOIN pairs USING (ui_acct_num)
    GROUP BY ALL
)
SELECT * FROM members JOIN sizes USING (group_id)
