SELECT * FROM sms_messages WHERE file_no = 'merge_20211112_0001_L0' AND replace(the_date, chr(10), '') != ''
