SELECT DiseaseCode, DiseaseName FROM disease_dict
