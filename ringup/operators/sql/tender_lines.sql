-- uses: flag_tender
SELECT * FROM flag_tender WHERE tender_flag = 1
