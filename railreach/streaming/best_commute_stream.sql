-- After all request files have landed, each answered request carries its recommended option.
SELECT * FROM best_option
