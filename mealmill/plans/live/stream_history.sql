-- uses: corrected_replies
SELECT * EXCLUDE (upload_id, day) FROM corrected_replies
