SELECT * FROM ${further_formats}
