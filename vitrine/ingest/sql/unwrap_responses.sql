-- uses: graded_responses
SELECT * EXCLUDE (payload) FROM graded_responses
