SELECT folder, file_count, md5(plain) AS checksum FROM ({{merged_folders}}) WHERE file_count > 0
