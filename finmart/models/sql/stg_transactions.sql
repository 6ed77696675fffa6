-- uses: transaction_versions
SELECT * EXCLUDE (version_no) FROM transaction_versions
QUALIFY version_no = max(version_no) OVER (PARTITION BY trans_num)
